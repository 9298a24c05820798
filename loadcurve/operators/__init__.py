"""DataFrame-to-DataFrame operators; compose them with ``DataFrame.transform``."""

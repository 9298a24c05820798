"""Licence notices in texts, by matching statistics on a suffix automaton.

One automaton holds every run of words of all templates. Reading a text word
by word, it knows at each word the longest run ending there that some template
contains. Long runs that follow each other in the same order as in a template
are chained, so a notice with a changed name or a missing word is still found.
The words that tell a licence from its relatives, such as its version, must be there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.license_texts import NOTICES, PHRASES, passages

# Bytes to lower-cased word characters; all others end a word. UTF-8 bytes of non-ASCII text are word characters.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def split_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: ASCII letters (lower-cased) and digits and all non-ASCII characters."""
    return (text or b"").translate(_FOLD).split()


def _holds(words: list[bytes], phrase: list[bytes]) -> bool:
    """Whether a phrase stands among words; a number may follow a v, as in v2."""
    plain = [w[1:] if w[:1] == b"v" and w[1:].isdigit() else w for w in words]
    return any(plain[i : i + len(phrase)] == phrase for i in range(len(plain)))


@dataclass
class _State:
    length: int = 0
    link: int = -1
    following: dict[bytes, int] = field(default_factory=dict)
    ends: set[tuple[int, int]] = field(default_factory=set)  # (template, place of the run's last word)
    phrases: list[tuple[int, int]] = field(default_factory=list)  # (words, phrase) that end every run here


@dataclass
class _Chain:
    first: int  # place of the first word in the template
    end: int  # last word in the text
    last: int  # and its place in the template
    words: int
    runs: list[tuple[int, int]] = field(default_factory=list)  # first and last word of each in the text


class LicenseScanner:
    """Finds phrases and template spans; ``min_run`` is the shortest run that can join a chain,
    ``max_gap`` the most words left out between two runs, ``coverage`` the share of a template that counts as found."""

    def __init__(self, phrases=PHRASES, notices=NOTICES, min_run: int = 3, max_gap: int = 8, coverage: float = 0.8):
        self.min_run, self.max_gap, self.coverage = min_run, max_gap, coverage
        self.labels = list(phrases.values())
        self.notices = [(label, split_words(text.encode())) for label, text, *_ in notices]
        self.needed = [[split_words(phrase.encode()) for phrase in needed] for _, _, *needed in notices]
        self.states = [_State()]
        texts = [words for _, words in self.notices]
        phrase_words = [split_words(p.encode()) for p in phrases]
        for number, words in enumerate(texts + phrase_words):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word)
                if number < len(texts):
                    self.states[last].ends.add((number, place))
        by_length = sorted(range(1, len(self.states)), key=lambda s: -self.states[s].length)
        for s in by_length:
            # Shorter runs never join a chain, and common ones would have very many ends.
            if self.states[self.states[s].link].length >= min_run:
                self.states[self.states[s].link].ends |= self.states[s].ends
        home = {}
        for number, words in enumerate(phrase_words):
            at = 0
            for word in words:
                at = self.states[at].following[word]
            home.setdefault(at, []).append((len(words), number))
        for s in reversed(by_length):
            self.states[s].phrases = home.get(s, []) + self.states[self.states[s].link].phrases
        self.known = frozenset(self.states[0].following)

    def _extend(self, last: int, word: bytes) -> int:
        """Add one word to the template being inserted; the state of the longest new run."""
        states = self.states
        if word in states[last].following:
            target = states[last].following[word]
            return target if states[target].length == states[last].length + 1 else self._split(last, word, target)
        new = len(states)
        states.append(_State(states[last].length + 1))
        at = last
        while at >= 0 and word not in states[at].following:
            states[at].following[word] = new
            at = states[at].link
        if at < 0:
            states[new].link = 0
        else:
            target = states[at].following[word]
            states[new].link = target if states[target].length == states[at].length + 1 else self._split(at, word, target)
        return new

    def _split(self, at: int, word: bytes, target: int) -> int:
        """Give the runs of ``target`` up to the length at ``at`` a state of their own."""
        states, copy = self.states, len(self.states)
        old = states[target]
        states.append(_State(states[at].length + 1, old.link, dict(old.following)))
        old.link = copy
        while at >= 0 and states[at].following.get(word) == target:
            states[at].following[word] = copy
            at = states[at].link
        return copy

    def scan(self, text: bytes | None) -> tuple[int, list[tuple[str, int]], list[tuple[str, int, int, float]]]:
        """Word count, phrase places (label, first word) and template spans (label, first, last word, share covered)."""
        words = split_words(text)
        known = self.known
        candidates = [i for i, w in enumerate(words) if w in known]
        places: list[tuple[str, int]] = []
        runs: list[tuple[int, int, int, int]] = []  # template, first word, first place in the template, words
        state, length, before = 0, 0, -2
        states = self.states

        def close(end: int) -> None:
            if length >= self.min_run:
                runs.extend((t, end - length + 1, e - length + 1, length) for t, e in states[state].ends)

        for i in candidates:
            if i != before + 1:
                close(before)
                state = length = 0
            word = words[i]
            if word not in states[state].following:
                close(before)
                while state and word not in states[state].following:
                    state = states[state].link
                length = states[state].length
            state, length = states[state].following[word], length + 1
            before = i
            for size, phrase in states[state].phrases:
                if size <= length:
                    places.append((self.labels[phrase], i - size + 1))
        close(before)
        return len(words), places, self._spans(words, runs)

    def _spans(self, words: list[bytes], runs: list[tuple[int, int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chain runs that follow each other in text and template alike; keep well-covered templates.

        A template goes if templates with more words found match most of the same words of the text.
        """
        open_chains: dict[int, list[_Chain]] = {}
        covered: list[tuple[int, float, int, _Chain]] = []

        def finish(template: int, chain: _Chain) -> None:
            size = len(self.notices[template][1])
            share = chain.words / size
            if share < self.coverage:
                return
            # The words that stand where the whole template would.
            there = words[max(0, chain.runs[0][0] - chain.first) : chain.end + size - chain.last]
            if all(_holds(there, phrase) for phrase in self.needed[template]):
                covered.append((chain.words, share, template, chain))

        for template, start, place, length in sorted(runs, key=lambda r: (r[1], -r[3], r[0], r[2])):
            alive = []
            for chain in open_chains.get(template, []):
                if start - chain.end - 1 > self.max_gap:
                    finish(template, chain)
                else:
                    alive.append(chain)
            end, last = start + length - 1, place + length - 1
            best = max(
                (c for c in alive if c.end < end and c.last < last and place - c.last - 1 <= self.max_gap),
                key=lambda c: c.words,
                default=None,
            )
            if best:
                best.words += min(length, end - best.end, last - best.last)
                best.end, best.last = end, last
            else:
                best = _Chain(place, end, last, length)
                alive.append(best)
            best.runs.append((start, end))
            open_chains[template] = alive
        for template, chains in open_chains.items():
            for chain in chains:
                finish(template, chain)
        matched = [{i for start, end in chain.runs for i in range(start, end + 1)} for *_, chain in covered]
        support: dict[str, set[int]] = {}
        for (_, _, template, _), words_found in zip(covered, matched):
            support.setdefault(self.notices[template][0], set()).update(words_found)
        ranked, alike = [], {}
        for (size, share, template, chain), words_found in zip(covered, matched):
            label = self.notices[template][0]
            place = (-len(support[label]), -size, -share, chain.runs[0][0], chain.end)
            ranked.append((place, template, label, words_found))
            alike.setdefault(place, set()).add(label)
        spans = []
        taken: set[int] = set()
        for place, _, label, words_found in sorted(ranked, key=lambda c: c[:2]):
            if 2 * len(words_found & taken) <= len(words_found):
                taken |= words_found
                if len(alike[place]) == 1:
                    spans.append((label, place[3], place[4], -place[2]))
        return sorted(spans, key=lambda s: (s[1], s[2], s[0]))


@cache
def full_scanner() -> LicenseScanner:
    """A scanner for all known notices and full texts, built once in each worker process."""
    return LicenseScanner(notices=[*NOTICES, *passages()])


def scan_licenses(documents: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """``doc_id, n_words, places, spans`` for every row of ``documents`` (``doc_id, text``).

    ``places`` lists each phrase found (``label, first``), ``spans`` each covered
    template (``label, first, last, share``); words count from 0. A NULL text is
    an empty one. Both lists are empty when nothing is found. A full licence
    text gives a span for each of its passages. ``scanner`` defaults to
    ``full_scanner``.
    """
    place = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))
    span = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("share", pa.float64())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = scanner or full_scanner()
        for batch in batches:
            found = [finder.scan(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([n for n, _, _ in found], pa.int64()),
                    pa.array([[{"label": a, "first": b} for a, b in p] for _, p, _ in found], place),
                    pa.array([[{"label": a, "first": b, "last": c, "share": min(d, 1.0)} for a, b, c, d in s] for _, _, s in found], span),
                ],
                ["doc_id", "n_words", "places", "spans"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        scanned,
        f"doc_id {kind}, n_words long, places array<struct<label string, first long>>, "
        "spans array<struct<label string, first long, last long, share double>>",
    )

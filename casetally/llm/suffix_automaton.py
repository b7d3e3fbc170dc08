"""A word-level suffix automaton that tracks the first document containing each substring."""

import marshal
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass


@dataclass
class SuffixAutomaton:
    """Each state's transitions, suffix link, longest substring length and first document id."""

    edges: list[dict[bytes, int]]
    link: list[int]
    longest: list[int]
    first: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, bytes]]) -> "SuffixAutomaton":
        """Build an automaton from ``(doc_id, text)`` passages, in time linear in the word count.

        Passages are appended in document order, so the one that creates a state is its first
        occurrence. Each starts with an empty sentinel word, which never occurs in a text, so
        matches cannot cross passage boundaries.
        """
        edges, link, longest, first = [{}], [-1], [0], [0]
        last = 0
        for doc_id, text in sorted(set(passages)):
            for word in (b"", *text.split()):
                state, last = last, len(edges)
                edges.append({})
                link.append(0)
                longest.append(longest[state] + 1)
                first.append(doc_id)
                while (
                    state >= 0
                    and (target := edges[state].setdefault(word, last)) == last
                ):
                    state = link[state]
                if state < 0:
                    continue
                if longest[target] == longest[state] + 1:
                    link[last] = target
                    continue
                clone = len(edges)
                edges.append(edges[target].copy())
                link.append(link[target])
                longest.append(longest[state] + 1)
                first.append(first[target])
                link[target] = link[last] = clone
                while state >= 0 and edges[state][word] == target:
                    edges[state][word] = clone
                    state = link[state]
        return cls(edges, link, longest, first)

    @classmethod
    def loads(cls, serialized: bytes) -> "SuffixAutomaton":
        """Deserialize an automaton from the output of :meth:`dumps`."""
        return cls(*marshal.loads(serialized))

    def dumps(self) -> bytes:
        """Serialize the automaton for use by other tasks of the same job."""
        return marshal.dumps((self.edges, self.link, self.longest, self.first))

    def matching_statistics(self, words: Sequence[bytes], doc_id: int) -> Iterator[int]:
        """Yield the length of the longest match with an earlier document ending at each word."""
        edges = self.edges
        link = self.link
        longest = self.longest
        first = self.first
        state = length = 0
        for word in words:
            while (target := edges[state].get(word)) is None or first[target] >= doc_id:
                if state == 0:
                    break
                state = link[state]
                length = longest[state]
            else:
                state, length = target, length + 1
            yield length

    def maximal_spans(
        self, text: bytes, doc_id: int, min_words: int
    ) -> list[list[int]]:
        """Return the merged ``[start, end)`` word ranges of matches of at least ``min_words``."""
        spans: list[list[int]] = []
        for end, length in enumerate(self.matching_statistics(text.split(), doc_id), 1):
            if length < min_words:
                continue
            if spans and end - length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - length, end])
        return spans

"""Executor-side byte-pair encoding (BPE) using dynamic programming over prefixes.

Any contiguous slice of a BPE encoding is itself the encoding of its bytes. So of all tokens that
are suffixes of a prefix, exactly one is compatible with the last token of the preceding bytes. A
table of each prefix's last token therefore holds the encodings of all prefixes and is append-only.
"""

import re
from array import array
from collections.abc import Callable, Hashable, Mapping, Sequence
from itertools import accumulate, pairwise
from math import inf

import ahocorasick
import regex

_ID_BYTES = 4
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHE_KEY_LENGTH = 64

# Letters and numbers added after Unicode 16. The ``regex`` module recognises them, but tiktoken
# treats them as symbols, and token ids must not depend on which library split the text.
_RECENT_UNICODE_PATTERN = re.compile(
    r"[\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F"
    r"\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE"
    r"\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1"
    r"\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6"
    r"\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2"
    r"\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6"
    r"\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED"
    r"\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F]"
)


def recover_merge_pairs(ranks: Mapping[bytes, int]) -> dict[int, tuple[int, int]]:
    """Map each token id to the pair it is merged from, omitting tokens that no merge produces."""
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("A byte-level vocabulary must hold all 256 bytes")
    merge_pairs = {}
    for token, rank in ranks.items():
        parts = [bytes([value]) for value in token]
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            if min(pair_ranks) == inf:
                break
            best_idx = pair_ranks.index(min(pair_ranks))
            parts[best_idx : best_idx + 2] = [parts[best_idx] + parts[best_idx + 1]]
        if len(parts) == 2:
            if any(len(part) > 1 and ranks[part] > rank for part in parts):
                raise ValueError(
                    f"Token {rank} ranks before a token that it is merged from"
                )
            merge_pairs[rank] = (ranks[parts[0]], ranks[parts[1]])
    return merge_pairs


class PrefixEncoder:
    """BPE encoder that encodes each piece (a split pattern match) using a last-token table."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        parts: Mapping[int, tuple[int, int]],
        pattern: str,
    ) -> None:
        self._ranks, self._parts = ranks, parts
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._can_follow = _BoundedCache(
            lambda pair: self._stay_apart(*array("i", pair))
        )
        self._encodings = _BoundedCache(self._encode_prefix)
        self._packed = {
            token: array("i", [rank]).tobytes()
            for token, rank in ranks.items()
            if len(token) == 1 or rank in parts
        }
        self._unmerged = ranks.keys() - self._packed.keys()
        self._endings = ahocorasick.Automaton()
        for token in self._packed:
            self._endings.add_word(token.decode("latin-1"), (ranks[token], len(token)))
        self._endings.make_automaton()

    def encode(self, text: str) -> bytes:
        """Return the text's token ids, packed as 32-bit integers."""
        pieces = self._pieces(text)
        if self._unmerged and not self._unmerged.isdisjoint(pieces):
            return array("i", self.read_table(text, self.table(text))).tobytes()
        return b"".join(map(self._encodings.__getitem__, pieces))

    def table(self, text: str) -> list[int]:
        """Return, for each byte of the text, the last token of the piece prefix ending there."""
        return [
            token for piece in self._pieces(text) for token in self._extended([], piece)
        ]

    def read_table(self, text: str, table: Sequence[int]) -> list[int]:
        """Reconstruct the text's token ids from its last-token table."""
        ids, start = [], 0
        for piece in self._pieces(text):
            ids += self._walk_back(table[start : start + len(piece)], piece)
            start += len(piece)
        return ids

    def edit(
        self, text: str, table: list[int], start: int, end: int, replacement: str
    ) -> tuple[str, list[int], int]:
        """Replace ``text[start:end]``; return the new text, its table and the recomputed entry count.

        An entry is reused if its piece has the same start and is unchanged up to that byte.
        """
        edited = text[:start] + replacement + text[end:]
        prefix_size = len(text[:start].encode())
        suffix_size = len(text[end:].encode())
        new_size = prefix_size + len(replacement.encode()) + suffix_size
        old_ends = dict(pairwise(accumulate(map(len, self._pieces(text)), initial=0)))
        new_table, num_computed = [], 0
        for piece in self._pieces(edited):
            offset, reusable = len(new_table), []
            if offset < prefix_size:
                reusable = table[
                    offset : min(old_ends.get(offset, offset), prefix_size)
                ]
            elif offset >= new_size - suffix_size:
                offset += len(table) - new_size
                reusable = table[offset : old_ends.get(offset, offset)]
            num_computed += max(0, len(piece) - len(reusable))
            new_table += self._extended(reusable[: len(piece)], piece)
        return edited, new_table, num_computed

    def _pieces(self, text: str) -> list[bytes]:
        if text.isascii() or not _RECENT_UNICODE_PATTERN.search(text):
            return list(map(str.encode, self._split(text)))
        lengths = map(
            len,
            self._split(_RECENT_UNICODE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)),
        )
        return [
            text[start:end].encode()
            for start, end in pairwise(accumulate(lengths, initial=0))
        ]

    def _encode_prefix(self, prefix: bytes) -> bytes:
        """Encode a prefix top-down with memoisation, so short pieces reuse cached prefixes."""
        if len(prefix) > _MAX_CACHE_KEY_LENGTH:
            return array(
                "i", self._walk_back(self._extended([], prefix), prefix)
            ).tobytes()
        for split_idx in range(len(prefix)):
            if last_id := self._packed.get(prefix[split_idx:]):
                preceding_ids = self._encodings[prefix[:split_idx]]
                if (
                    not preceding_ids
                    or self._can_follow[preceding_ids[-_ID_BYTES:] + last_id]
                ):
                    return preceding_ids + last_id
        return b""

    def _extended(self, table: list[int], piece: bytes) -> list[int]:
        """Extend the table for a prefix of ``piece`` in place to cover the whole piece."""
        offset, can_follow = len(table), self._can_follow
        if offset == len(piece):
            return table
        for end, (token, size) in self._endings.iter(piece.decode("latin-1")):
            if end == offset and (size > end or can_follow[table[end - size], token]):
                table.append(token)
                offset += 1
        return table

    def _walk_back(self, table: Sequence[int], piece: bytes) -> list[int]:
        """Backtrack through the table to get a piece's token ids.

        A piece that is in the vocabulary encodes as that token, even if no merge produces it.
        """
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, end = [], len(piece)
        while end:
            ids.append(table[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding two tokens' concatenated bytes yields the same two tokens.

        Merges are undone in reverse order. The pair is compatible unless, at some step, the tokens
        at the boundary could have merged before the most recently undone merge. Ties in rank go
        to the leftmost merge.
        """
        rank_limit = inf
        while (
            self._ranks.get(self._tokens[left] + self._tokens[right], inf) >= rank_limit
        ):
            if right in self._parts and (right >= left or left not in self._parts):
                rank_limit = right + 1
                right = self._parts[right][0]
            elif left in self._parts:
                rank_limit, left = left, self._parts[left][1]
            else:
                return True
        return False


class _BoundedCache(dict):
    """Cache of results for short keys. It is cleared when full, so hits need no bookkeeping."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        result = self._compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result

"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie.  When a walk can't go on, the tokens that the greedy
match has settled by then can be taken off at once: each trie node knows how many
that are and at which node the walk continues (Song et al., "Fast WordPiece
Tokenization").  No token is ever built; only counts are added.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable

from pyspark.sql import DataFrame

from fleetlens.llm.rows import map_texts

#: Words kept with their counts; the table is emptied when full.
_KNOWN = 200_000


class LongestMatch:
    """Counts the tokens of a word under greedy longest match over a vocabulary of byte strings."""

    def __init__(self, tokens: Iterable[bytes]):
        self.next: dict[int, int] = {}  # node * 256 + byte -> node; node 0 is the root
        last_of, parent, is_token = [0], [0], [False]
        for token in tokens:
            node = 0
            for byte in token:
                key = node << 8 | byte
                if key not in self.next:
                    self.next[key] = len(parent)
                    parent.append(node)
                    last_of.append(byte)
                    is_token.append(False)
                node = self.next[key]
            is_token[node] = node != 0
        depth = [0] * len(parent)
        for node in range(1, len(parent)):  # a parent always has the smaller number
            depth[node] = depth[parent[node]] + 1
        #: Where to go on after a mismatch (-1: no token fits) and how many tokens are settled by that.
        self.fail, self.settled = [-1] * len(parent), [0] * len(parent)
        for node in sorted(range(1, len(parent)), key=depth.__getitem__):
            if is_token[node]:
                self.fail[node], self.settled[node] = 0, 1
                continue
            at, count = self.fail[parent[node]], self.settled[parent[node]]
            while at >= 0 and (at << 8 | last_of[node]) not in self.next:
                count += self.settled[at]
                at = self.fail[at]
            if at >= 0:
                self.fail[node], self.settled[node] = self.next[at << 8 | last_of[node]], count

    def count(self, word: bytes) -> int | None:
        """Tokens of ``word``; None if greedy matching gets stuck."""
        step, fail, settled = self.next.get, self.fail, self.settled
        node = count = 0
        for byte in word:
            while (to := step(node << 8 | byte)) is None:
                count += settled[node]
                node = fail[node]
                if node < 0:
                    return None
            node = to
        while node > 0:
            count += settled[node]
            node = fail[node]
        return count if node == 0 else None


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens of a rank file: base64 of the token's bytes and its rank on each line."""
    with open(path, "rb") as f:
        return [base64.b64decode(line.split()[0]) for line in f if line.strip()]


def count_tokens(docs: DataFrame, vocabulary: list[bytes], carry: list[str] | None = None) -> DataFrame:
    """Per document: struct ``doc`` (columns ``carry``, all for None), ``n_words``, ``n_tokens`` and ``n_unknown``.

    Words are split at ASCII white space and matched with one space before them,
    as byte-level vocabularies mark the start of a word.  A word that the vocabulary
    can't spell counts as one token and as unknown.  Null and empty texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute():
        matcher, known = LongestMatch(shared.value), {}

        def look_up(word: bytes) -> tuple[int, int]:
            n = matcher.count(b" " + word)
            found = (1, 1) if n is None else (n, 0)
            if len(word) < 64:
                if len(known) >= _KNOWN:
                    known.clear()
                known[word] = found
            return found

        def count(texts: list) -> tuple[list, list, list]:
            words, tokens, unknown = [], [], []
            for text in texts:
                found = [known.get(w) or look_up(w) for w in (text or "").encode().split()]
                words.append(len(found))
                tokens.append(sum(f[0] for f in found))
                unknown.append(sum(f[1] for f in found))
            return words, tokens, unknown

        return count

    return map_texts(docs, compute, "n_words bigint, n_tokens bigint, n_unknown bigint", carry)

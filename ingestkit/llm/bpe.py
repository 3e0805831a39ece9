"""Byte-pair encoding as a shortest path over the pieces of a vocabulary.

A text's encoding by merges is the one way to cut it into pieces in which every
two neighbours stay apart when the merges are replayed on those two alone.
So the encoder is a weighted transducer: its states are the last piece read, a
transition to the next piece costs one token if the two stay apart, and is
absent (infinite cost) if they would merge. Composed with a text, it has a
single finite path, which a left-to-right pass finds without replaying merges
over the text.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator

#: Transitions that a worker remembers before it starts afresh.
REMEMBERED = 400_000


class PieceTransducer:
    """The transducer of one vocabulary.

    ``pieces`` holds every piece that merges can make; single units (bytes or
    characters) always count as pieces. ``rank(left, right)`` gives the place of
    a merge in the order of merges, lower first, or None if the two never merge.
    """

    def __init__(self, pieces: dict[Hashable, int], rank: Callable[[Hashable, Hashable], float | None]):
        self.rank = rank
        #: Every ending of a piece, and whether it is a piece itself.
        self.endings = {p[i:]: False for p in pieces for i in range(len(p))} | dict.fromkeys(pieces, True)
        self.apart: dict[tuple, bool] = {}

    def merged(self, text) -> list:
        """Replays the merges on a short text, best rank first, leftmost among equals."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            ranked = [(r, i) for i in range(len(parts) - 1) if (r := self.rank(parts[i], parts[i + 1])) is not None]
            if not ranked:
                break
            i = min(ranked)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, left, right) -> bool:
        """Whether ``right`` can follow ``left``; an empty ``left`` is the start of the text."""
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) >= REMEMBERED:
                self.apart.clear()
            known = self.merged(left + right) == ([left, right] if left else [right])
            self.apart[left, right] = known
        return known

    def paths(self, texts: list) -> Iterator[tuple[int, list]]:
        """The pieces on the cheapest path through each text, with the text's place in the list.

        The last piece before a position depends only on what precedes it, so
        texts are taken in sorted order and keep what they share with the one before.
        """
        endings, apart, before, last = self.endings, self.apart, texts[0][:0] if texts else "", [""]
        for at in sorted(range(len(texts)), key=texts.__getitem__):
            text, shared = texts[at], 0
            for a, b in zip(before, text):
                if a != b:
                    break
                shared += 1
            last[shared + 1:] = []
            last[0] = text[:0]
            for end in range(shared + 1, len(text) + 1):
                start, starts = end - 1, [end - 1]
                if text[start:end] in endings:
                    start -= 1
                    while start >= 0 and (known := endings.get(text[start:end])) is not None:
                        if known:
                            starts.append(start)
                        start -= 1
                for start in reversed(starts):
                    step = last[start], text[start:end]
                    if apart[step] if step in apart else self.follows(*step):
                        last.append(step[1])
                        break
            before, out, end = text, [], len(text)
            while end:
                out.append(last[end])
                end -= len(last[end])
            yield at, out[::-1]

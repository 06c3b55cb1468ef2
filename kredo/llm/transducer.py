"""A minimal acyclic transducer: sorted strings to their ordinals, in little more than the strings' distinct parts."""

from __future__ import annotations

from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from os.path import commonprefix


@dataclass(frozen=True)
class Transducer:
    """States share their endings. An edge's skip counts the strings that lie before those it leads to, so the skips on a
    string's way add up to its ordinal."""

    #: Where each state's edges begin; one more entry ends the last.
    first: array
    labels: bytes
    skips: array
    targets: array
    final: bytes

    @classmethod
    def of(cls, strings: Iterable[bytes]) -> Transducer:
        """From distinct strings in ascending order."""
        known: dict[tuple, int] = {}
        first, labels, skips, targets, final, sizes = array("q", [0]), bytearray(), array("q"), array("q"), bytearray(), []

        def state(ends: bool, edges: list[tuple[int, int]]) -> int:
            """The state with these edges; strings that go on alike end in the same one."""
            key = (ends, *edges)
            if key not in known:
                known[key] = len(sizes)
                total = int(ends)
                for label, target in edges:
                    labels.append(label)
                    skips.append(total)
                    targets.append(target)
                    total += sizes[target]
                sizes.append(total)
                final.append(ends)
                first.append(len(labels))
            return known[key]

        # The states on the way of the last string are open: more edges may follow.
        last, way = b"", [(False, [])]

        def close(depth: int) -> None:
            while len(way) > depth + 1:
                done = state(*way.pop())
                way[-1][1].append((last[len(way) - 1], done))

        for string in strings:
            close(len(commonprefix([last, string])))
            way += [(False, []) for _ in range(len(string) - len(way) + 1)]
            way[-1] = (True, way[-1][1])
            last = string
        close(0)
        state(*way[0])
        return cls(first, bytes(labels), skips, targets, bytes(final))

    def ordinal(self, string: bytes) -> int:
        """How many strings are smaller; -1 for a string that is not there."""
        state, found = len(self.final) - 1, 0
        for label in string:
            edge = self.labels.find(label, self.first[state], self.first[state + 1])
            if edge < 0:
                return -1
            found += self.skips[edge]
            state = self.targets[edge]
        return found if self.final[state] else -1

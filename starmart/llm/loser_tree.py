"""K-way merge of front-coded string runs using an LCP-aware loser tree.

Tracking the longest common prefix (LCP) avoids comparing known prefixes again.
See Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence

EXHAUSTED = -1


def merge_runs(
    suffixes: bytes, input_lcps: Sequence[int], bounds: Sequence[int], width: int
) -> tuple[array, array]:
    """Return the string indices in sorted order and each string's LCP length with its predecessor.

    Run r holds the strings from ``bounds[r]`` up to ``bounds[r + 1]`` and must be non-empty and
    sorted ascending. String i has ``width`` bytes. The first ``input_lcps[i]`` are shared with the
    previous string in its run, and the rest are stored at their original offsets in the i-th
    ``width``-byte slot of ``suffixes``.

    Each node stores the loser of its comparison and the loser's LCP with the winner. On the path
    from the last winning run to the root, all LCPs are therefore relative to the last output
    string. The longer LCP wins without a byte comparison; ties are compared from the LCP onward.
    """
    n_runs = len(bounds) - 1
    cursors = list(bounds[:-1])
    heads = [suffixes[index * width : (index + 1) * width] for index in cursors]
    losers, node_lcps = [None] * n_runs, [0] * n_runs

    def sift_up(run: int, lcp: int) -> tuple[int, int]:
        node = (run + n_runs) >> 1
        while node:
            other = losers[node]
            if other is None:
                losers[node] = run
                break
            if node_lcps[node] > lcp:
                losers[node], run = run, other
                node_lcps[node], lcp = lcp, node_lcps[node]
            elif node_lcps[node] == lcp != EXHAUSTED:
                run_key = int.from_bytes(heads[run][lcp:], "big")
                other_key = int.from_bytes(heads[other][lcp:], "big")
                node_lcps[node] = width - ((run_key ^ other_key).bit_length() + 7 >> 3)
                if other_key < run_key:
                    losers[node], run = run, other
            node >>= 1
        return run, lcp

    winner, lcp = 0, EXHAUSTED
    for run in range(n_runs):
        winner, lcp = sift_up(run, 0)

    order, output_lcps = array("q"), array("q")
    while lcp != EXHAUSTED:
        order.append(cursors[winner])
        output_lcps.append(lcp)
        cursors[winner] = index = cursors[winner] + 1
        if index == bounds[winner + 1]:
            winner, lcp = sift_up(winner, EXHAUSTED)
        else:
            next_lcp = input_lcps[index]
            suffix = suffixes[index * width + next_lcp : (index + 1) * width]
            heads[winner] = heads[winner][:next_lcp] + suffix
            winner, lcp = sift_up(winner, next_lcp)
    return order, output_lcps

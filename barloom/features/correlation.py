"""Pairwise rolling correlation features."""

from functools import partial
from itertools import combinations

from barloom import defaults
from barloom.arguments import ColumnNames, RowCounts, normalize_names, normalize_windows
from barloom.features.family import FeatureFamily, passthrough_outputs
from barloom.functions.sliding import rolling_correlations
from barloom.operators.per_series import Scan
from barloom.timeline import Timeline


class RollingCorrelations(FeatureFamily):
    """Adds `corr_{a}_{b}_{w}`: the Pearson correlation of each pair of series over the last w rows, with
    the target's pairs first. Null if either series has missing values or is constant in the window.
    """

    def __init__(
        self, target: str, others: ColumnNames, windows: RowCounts = defaults.WINDOWS
    ):
        self.inputs = normalize_names([target], "target") + normalize_names(
            others, "others"
        )
        self.windows = normalize_windows(windows)
        self.pairs = list(combinations(range(len(self.inputs)), 2))

    @property
    def lookback(self) -> int:
        return max(self.windows) - 1

    def scans(self) -> list[Scan]:
        pairs_by_window = {
            w: [pair for pair in self.pairs if self.wants(self._name(pair, w))]
            for w in self.windows
        }
        return [
            Scan(
                partial(rolling_correlations, pairs=pairs, rows=w),
                self.inputs,
                tuple(self._name(pair, w) for pair in pairs),
            )
            for w, pairs in pairs_by_window.items()
        ]

    def outputs(self, timeline: Timeline) -> dict[str, str]:
        return passthrough_outputs(
            self._name(pair, w) for pair in self.pairs for w in self.windows
        )

    def _name(self, pair: tuple[int, int], rows: int) -> str:
        return f"corr_{self.inputs[pair[0]]}_{self.inputs[pair[1]]}_{rows}"

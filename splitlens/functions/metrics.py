"""The default metric catalogue of the per-user unit table.

Fifteen "did it at least once" conversion metrics share the activity flag as denominator; four
money metrics follow. Column names keep the warehouse spellings (``payed_purchase``) so that unit
tables prepared elsewhere load unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

# The fifteen daily counters, in catalogue order; each gives a conversion metric of the same name.
CONVERSION_COUNTERS = (
    "complete_purchase",
    "payed_purchase",
    "cancels",
    "add_to_cart",
    "add_to_cart_catalog",
    "add_to_cart_search",
    "add_to_cart_product_page",
    "search_for_item",
    "view_catalog_all",
    "view_catalog_1",
    "view_catalog_2",
    "view_catalog_3",
    "view_product_page",
    "view_product_page_search",
    "view_product_page_catalog",
)

# The four money metrics, in catalogue order after the conversion metrics.
MONEY_METRICS = ("arpu", "arppu", "margin_per_user", "avg_check")

DEFAULT_METRICS = CONVERSION_COUNTERS + MONEY_METRICS

NUM_SUFFIX = "_num"
DEN_SUFFIX = "_den"
MEAN_SUFFIX = "_mean"
# Suffix of the linearised column that belongs to a ratio metric's numerator.
LINEARISED_SUFFIX = "_num_tailor_mean"


@dataclass(frozen=True)
class RatioMetric:
    """A metric whose value is sum(num) / sum(den) over the units of an arm."""

    name: str
    num: str
    den: str
    # A linearised per-unit column supplied with the units, or None to linearise here.
    mean: str | None = None


@dataclass(frozen=True)
class MeanMetric:
    """A per-unit column that is only compared through bucket means (t-test)."""

    name: str
    column: str


@dataclass(frozen=True)
class MetricSet:
    ratios: tuple[RatioMetric, ...]
    means: tuple[MeanMetric, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(m.name for m in self.ratios) + tuple(m.name for m in self.means)

    def only(self, names) -> "MetricSet":
        keep = set(names)
        return MetricSet(
            tuple(m for m in self.ratios if m.name in keep),
            tuple(m for m in self.means if m.name in keep),
        )


def default_metric_set() -> MetricSet:
    return MetricSet(tuple(RatioMetric(m, m + NUM_SUFFIX, m + DEN_SUFFIX) for m in DEFAULT_METRICS))


def discover_metric_set(columns) -> MetricSet:
    """Find the metrics a unit table defines by its column names.

    ``<m>_num`` pairs with ``<m>_den`` by name (only the final suffix is stripped). A ratio's
    linearised column ``<m>_num_tailor_mean`` is used when present. Any other column ending in
    ``_mean`` is a mean-only metric named by the whole column. An unpaired numerator or
    denominator is an error.
    """
    cols = list(columns)
    colset = set(cols)
    nums = [c for c in cols if c.endswith(NUM_SUFFIX)]
    dens = [c for c in cols if c.endswith(DEN_SUFFIX)]
    num_stems = {c[: -len(NUM_SUFFIX)] for c in nums}
    den_stems = {c[: -len(DEN_SUFFIX)] for c in dens}
    orphans = sorted((num_stems ^ den_stems))
    if orphans:
        raise ValueError(f"numerator and denominator columns do not pair for: {', '.join(orphans)}")
    ratios = []
    linearised = set()
    for c in nums:
        stem = c[: -len(NUM_SUFFIX)]
        mean_col = stem + LINEARISED_SUFFIX
        if mean_col in colset:
            linearised.add(mean_col)
            ratios.append(RatioMetric(stem, c, stem + DEN_SUFFIX, mean_col))
        else:
            ratios.append(RatioMetric(stem, c, stem + DEN_SUFFIX, None))
    means = [MeanMetric(c, c) for c in cols if c.endswith(MEAN_SUFFIX) and c not in linearised]
    return MetricSet(tuple(ratios), tuple(means))

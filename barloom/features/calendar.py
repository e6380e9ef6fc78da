"""Calendar features derived from the time column."""

from barloom.features.family import FeatureFamily
from barloom.functions.expressions import to_indicator, quote
from barloom.timeline import Timeline


class Calendar(FeatureFamily):
    """Adds `month`, `weekday` (Monday is 0), `quarter`, `is_month_end`, `month_sin` and `month_cos`.

    Month end is the last calendar day of the month, whether or not it is a trading day.
    """

    def outputs(self, timeline: Timeline) -> dict[str, str]:
        date_expr = f"CAST({quote(timeline.time)} AS DATE)"
        angle = f"2 * pi() * month({date_expr}) / 12"
        return {
            "month": f"month({date_expr})",
            "weekday": f"weekday({date_expr})",
            "quarter": f"quarter({date_expr})",
            "is_month_end": to_indicator(f"{date_expr} = last_day({date_expr})"),
            "month_sin": f"sin({angle})",
            "month_cos": f"cos({angle})",
        }

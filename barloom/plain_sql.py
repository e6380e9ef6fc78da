"""SQL fragments for the DuckDB reference queries that define each job's expected output.

They follow the definitions as literally as possible, regardless of performance, and share no code
with the jobs. Each input table is available as a view of the same name.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations

WINDOWS = (5, 22, 63)
LAGS = (1, 5, 22)
MARKETS = {
    "home": "^HOME",
    "world": "^WORLD",
    "oil": "OIL=F",
    "fx": "FX=X",
    "vix": "^FEAR",
    "crude": "CRUDE=F",
}
PRICES = ("open_px", "high_px", "low_px", "close_px", "adj_close")

HAS_VALID_PRICE = "isfinite(adj_close) AND adj_close > 0"


def clean(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def flag(condition: str) -> str:
    return f"CASE WHEN {condition} THEN 1 ELSE 0 END"


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def extend(source: str, *columns: str | Iterable[str]) -> str:
    """Build a query that appends `columns` to `source`."""
    exprs = [
        expr
        for column in columns
        for expr in ([column] if isinstance(column, str) else column)
    ]
    return f"SELECT *, {', '.join(exprs)} FROM ({source})"


def select_matching_columns(source: str, pattern: str, keys: str = "symbol, dt") -> str:
    """Select the keys of `source` and the columns whose names fully match the regex `pattern`."""
    return f"SELECT {keys}, COLUMNS('^({pattern})$') FROM ({source})"


CLEAN_BAR = ", ".join([*(f"{clean(price)} AS {price}" for price in PRICES), "volume"])

STORED_BARS = """
    SELECT * FROM market_bars
    UNION ALL SELECT * FROM daily_bars WHERE symbol NOT IN (SELECT symbol FROM market_bars)"""

CURRENT_DOWNLOADS = f"""
    SELECT symbol, dt, {CLEAN_BAR}, download_id, fetched_at FROM bar_downloads WHERE dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, dt ORDER BY fetched_at DESC, download_id DESC) = 1"""

MERGED_BARS = f"""
    SELECT * EXCLUDE (download_id, fetched_at) FROM ({CURRENT_DOWNLOADS})
    UNION ALL SELECT symbol, dt, {CLEAN_BAR} FROM daily_bars ANTI JOIN bar_downloads USING (symbol, dt)"""

DEDUPLICATED_FEED = "(SELECT DISTINCT * FROM intraday_bars)"


def with_markets(source: str, names: Sequence[str], condition: str = "true") -> str:
    """Inner join `source` by date to each named market series, using only market bars that meet `condition`."""
    joins = " ".join(
        f"JOIN (SELECT dt, {clean('adj_close')} AS {name} FROM market_bars "
        f"WHERE symbol = '{MARKETS[name]}' AND {condition}) USING (dt)"
        for name in names
    )
    return f"SELECT * FROM ({source}) {joins}"


def month_ends(source: str, keys: str) -> str:
    """Select the last non-missing `obs_value` of every month between a series' first and last row."""
    return f"""
        SELECT {keys}, month_end, obs_dt, obs_value
        FROM (SELECT {keys}, last_day(unnest(generate_series(
                     date_trunc('month', min(dt)), date_trunc('month', max(dt)), INTERVAL 1 MONTH))) AS month_end
              FROM ({source}) GROUP BY {keys})
        LEFT JOIN (SELECT {keys}, last_day(dt) AS month_end, max(dt) AS obs_dt, arg_max(obs_value, dt) AS obs_value
                   FROM ({source}) WHERE NOT isnan(obs_value) GROUP BY ALL) USING ({keys}, month_end)"""


def with_indicator(
    source: str, name: str, since: str = "0001-01-01", dated: bool = False
) -> str:
    """Add the indicator's value to `source` using an as-of join on date."""
    observations = f"SELECT * FROM indicator_obs WHERE series_name = '{name}' AND dt >= DATE '{since}'"
    if name != "policy_rate":
        observations = f"SELECT month_end AS dt, obs_value FROM ({month_ends(observations, 'series_name')})"
    return f"""
        SELECT bar.*, {clean('entry.obs_value')} AS {name} {f', entry.dt AS {name}_since' if dated else ''}
        FROM ({source}) bar ASOF LEFT JOIN ({observations}) entry ON bar.dt >= entry.dt"""


def daily_returns(*markets: str) -> str:
    """Select prices and log returns of the targets and named market series, on dates when all have valid prices."""
    prices = with_markets(
        f"SELECT symbol, dt, adj_close FROM daily_bars WHERE {HAS_VALID_PRICE}",
        markets,
        HAS_VALID_PRICE,
    )
    return extend(prices, BY_DAY.returns("adj_close", markets))


@dataclass(frozen=True)
class SeriesWindow:
    """Builder for window expressions partitioned by `keys` and ordered by `time`."""

    keys: str
    time: str

    def over(self, rows: int | None = None) -> str:
        frame = f"ROWS {rows - 1} PRECEDING" if rows else ""
        return f"OVER (PARTITION BY {self.keys} ORDER BY {self.time} {frame})"

    def lag(self, value: str, rows: int = 1) -> str:
        return f"lag({value}, {rows}) {self.over()}"

    def lags(self, columns: Iterable[str], lags: Sequence[int] = LAGS) -> list[str]:
        return [
            f"{self.lag(column, k)} AS {column}_lag_{k}"
            for column in columns
            for k in lags
        ]

    def rolling(self, function: str, value: str, rows: int) -> str:
        return f"CASE WHEN count({value}) {self.over(rows)} = {rows} THEN {function}({value}) {self.over(rows)} END"

    def corr(self, x: str, y: str, rows: int) -> str:
        both_non_constant = " AND ".join(
            f"{self.rolling('min', column, rows)} < max({column}) {self.over(rows)}"
            for column in (x, y)
        )
        return (
            f"CASE WHEN {both_non_constant} THEN corr({x}, {y}) {self.over(rows)} END"
        )

    def quartile(
        self, value: str, level: float, rows: int = 252, min_values: int = 201
    ) -> str:
        frame = self.over(rows)
        return f"CASE WHEN count({value}) {frame} >= {min_values} THEN quantile_cont({value}, {level}) {frame} END"

    def returns(self, target: str, others: Sequence[str] = ()) -> list[str]:
        aliases = {
            target: "log_return",
            **{other: f"{other}_logreturns" for other in others},
        }
        return [
            f"CASE WHEN {price} / {self.lag(price)} > 0 THEN ln({price} / {self.lag(price)}) END AS {alias}"
            for price, alias in aliases.items()
        ]

    def calendar(self) -> list[str]:
        day = f"{self.time}::DATE"
        return [
            f"month({day})::INT AS month",
            f"(isodow({day}) - 1)::INT AS weekday",
            f"quarter({day})::INT AS quarter",
            f"{flag(f'{day} = last_day({day})')} AS is_month_end",
            *(
                f"{function}(2 * pi() * month({day}) / 12) AS month_{function}"
                for function in ("sin", "cos")
            ),
        ]

    def correlations(self, columns: Sequence[str]) -> list[str]:
        return [
            f"{self.corr(a, b, w)} AS corr_{a}_{b}_{w}"
            for a, b in combinations(columns, 2)
            for w in WINDOWS
        ]

    def market_regimes(self) -> list[str]:
        ratio = f"vix / nullif({self.lag('vix')}, 0)"
        return [
            f"{flag('vix < 15')} AS vix_regime_low",
            f"{flag('vix > 25')} AS vix_regime_high",
            f"{flag(f'{ratio} - 1 > 0.2')} AS vix_spike",
            f"{flag(f'CASE WHEN {ratio} > 0 THEN ln({ratio}) END < -0.15')} AS vix_calm_down",
        ]

    def diff_lags(
        self, columns: Iterable[str], lags: Sequence[int] = LAGS
    ) -> list[str]:
        return [
            f"{self.lag(c, k)} - {self.lag(c, k + 1)} AS diff_1_{c}_lag_{k}"
            for c in columns
            for k in lags
        ]

    def with_rate_events(self, source: str, lags: Sequence[int] = LAGS) -> str:
        event = f"CASE WHEN policy_rate - {self.lag('policy_rate')} = 0 THEN 0 ELSE 1 END AS policy_rate_event"
        return extend(extend(source, event), self.lags(["policy_rate_event"], lags))

    def with_moving_averages(
        self, source: str, columns: Sequence[str], windows: Sequence[int] = WINDOWS
    ) -> str:
        def rolling_mean(c: str, w: int) -> str:
            is_constant = f"{self.rolling('min', c, w)} = {self.rolling('max', c, w)}"
            return (
                f"CASE WHEN {is_constant} THEN {c} ELSE {self.rolling('avg', c, w)} END"
            )

        short, *_, long = windows
        averages = [
            f"{rolling_mean(c, w)} AS {c}_ma_{w}" for c in columns for w in windows
        ]
        flags = [
            f"{flag(f'{c} - {c}_ma_{w} >= 1e-9')} AS {c}_above_ma_{w}"
            for c in columns
            for w in windows
        ]
        spreads = [
            f"{c}_ma_{short} - {c}_ma_{long} AS {c}_spread_ma_{short}_{long}"
            for c in columns
        ]
        return extend(extend(source, averages), flags, spreads)

    def with_volume_features(
        self, source: str, spans: Sequence[int] = (5, 21), sums: Sequence[int] = (3, 5)
    ) -> str:
        ewm_means = [
            f"sum({_ewm_weight(w)} * past.log_volume) / sum({_ewm_weight(w)}) AS log_volume_ewm_{w}"
            for w in spans
        ]
        volume_diffs = extend(
            source, f"log_volume - {self.lag('log_volume')} AS log_volume_diff_1"
        )
        return extend(
            self._with_history(volume_diffs, ewm_means),
            (f"log_volume - log_volume_ewm_{w} AS log_volume_buzz_{w}" for w in spans),
            (
                f"{self.rolling('sum', 'log_volume_diff_1', w)} AS log_volume_momentum_{w}"
                for w in sums
            ),
            (
                f"{self.rolling('stddev_samp', 'log_volume_diff_1', w)} AS log_volume_volatility_{w}"
                for w in spans
            ),
            f"{flag(f'log_volume - log_volume_ewm_{spans[-1]} > ln(2)')} AS volume_spike",
        )

    def with_volatility(
        self, source: str, columns: Sequence[str], spans: Sequence[int] = WINDOWS
    ) -> str:
        """Add volatilities and their ratios for all columns, plus spreads and correlations against the first."""
        (target, *others), (short, *_, long) = columns, spans
        long_vols = {c: f"{c}_vol_{long}" for c in columns}
        return extend(
            self._with_history(
                source,
                [
                    f"{_ewm_volatility(c, w)} AS {c}_vol_{w}"
                    for c in columns
                    for w in spans
                ],
            ),
            (
                f"IF({long_vols[c]} >= 1e-9, {c}_vol_{short} / {long_vols[c]}, NULL) AS {c}_vol_ratio_{short}_{long}"
                for c in long_vols
            ),
            (
                f"{target}_vol_{w} - {c}_vol_{w} AS vol_spread_{target}_{c}_{w}"
                for c in others
                for w in spans
            ),
            (
                f"{self.corr(long_vols[target], long_vols[c], long)} AS vol_corr_{target}_{c}_{long}"
                for c in others
            ),
        )

    def volatility_regimes(self, columns: Sequence[str]) -> list[str]:
        regimes = []
        for column in columns:
            vol_col = f"{column}_vol_63"
            regimes.append(
                f"{flag(f'{vol_col} - {self.quartile(vol_col, 0.75)} >= 1e-9')} AS {column}_high_vol_regime"
            )
            regimes.append(
                f"{flag(f'{self.quartile(vol_col, 0.25)} - {vol_col} >= 1e-9')} AS {column}_low_vol_regime"
            )
        return regimes

    def _with_history(self, source: str, aggregates: Sequence[str]) -> str:
        """Add expanding-window aggregates by joining each row (`now`) to itself and all earlier rows (`past`)."""
        return f"""
            WITH numbered AS MATERIALIZED ({extend(source, f'row_number() {self.over()} AS i')})
            SELECT * EXCLUDE (i) FROM numbered JOIN (
                SELECT now.{self.keys}, now.i, {', '.join(aggregates)}
                FROM numbered now JOIN numbered past ON past.{self.keys} = now.{self.keys} AND past.i <= now.i
                GROUP BY ALL
            ) USING ({self.keys}, i)"""


BY_DAY = SeriesWindow("symbol", "dt")
BY_SECOND = SeriesWindow("symbol", "ts")


def _ewm_weight(span: int) -> str:
    return f"pow(1 - 2 / {span + 1}, now.i - past.i)"


def _ewm_volatility(column: str, span: int) -> str:
    weight, x = _ewm_weight(span), f"past.{column}"
    weight_sum, squared_weight_sum = (
        f"sum({term} * ({x} IS NOT NULL)::INT)"
        for term in (weight, f"{weight} * {weight}")
    )
    squared_deviation_sum = f"greatest(sum({weight} * {x} * {x}) - pow(sum({weight} * {x}), 2) / {weight_sum}, 0)"
    return f"CASE WHEN count({x}) >= {span} THEN sqrt(252 * {squared_deviation_sum} / ({weight_sum} - {squared_weight_sum} / {weight_sum})) END"

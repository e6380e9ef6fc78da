"""Small input tables covering the edge cases that the jobs must handle.

All symbols, prices and corrupt file contents are synthetic test data.
"""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
ALL_DAYS = [date(2022, 1, 1) + timedelta(days) for days in range(800)]
WEEKDAYS = [day for day in ALL_DAYS if day.weekday() < 5]

# Symbols that are unsafe as file names or easily confused with one another.
EDGE_CASE_SYMBOLS = (
    "^PLAIN",
    "plain",
    "A=F",
    "A_F",
    "_x",
    ".hidden",
    "a/../b",
    "50% +ação",
    "q:*?[z]",
    "it's",
    " ",
    "",
)


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write every input table as Parquet. Tables not given in `rows` are written empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        np.random.default_rng(0).shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path) -> str:
    rng = np.random.default_rng(7)
    daily_bars = _make_daily_bars(rng)
    return write_tables(
        folder,
        daily_bars=daily_bars,
        market_bars=_make_market_bars(rng),
        indicator_obs=_make_observations(rng),
        intraday_bars=_make_feed(rng),
        bar_downloads=_make_downloads(daily_bars),
        cache_files=_make_cache_files(),
        download_requests=_make_requests(),
        dataset_specs=_make_specs(),
    )


def make_panel(spark: SparkSession, symbol: str = "A", **columns) -> DataFrame:
    """Create a DataFrame containing one daily series with the given columns."""
    length = len(next(iter(columns.values())))
    return spark.createDataFrame(
        pa.table({"symbol": [symbol] * length, "dt": ALL_DAYS[:length]} | columns)
    )


def make_bar(price: float | None, volume: int | None = 100) -> tuple:
    """Return a bar's five prices, at fixed offsets from `price`, followed by its volume."""
    prices = [
        None if price is None else price + offset for offset in (-0.25, 1, -1, 0.5, 0)
    ]
    return *prices, volume


def generate_random_walk(
    rng: np.random.Generator, length: int, start: float = 50.0, step: float = 0.02
) -> list[float]:
    return np.round(start * np.exp(np.cumsum(rng.normal(0, step, length))), 3).tolist()


def _make_series(rng, symbol, times, prices=None, faults=None, volume=None):
    prices = dict(enumerate(prices or generate_random_walk(rng, len(times)))) | (
        faults or {}
    )
    volumes = [
        int(rng.lognormal(9, 0.8)) if rng.random() > 0.04 else (0, None)[i % 2]
        for i in prices
    ]
    return [
        (symbol, time, *make_bar(prices[i], volumes[i] if volume is None else volume))
        for i, time in enumerate(times)
    ]


def _make_daily_bars(rng):
    def make_series(*args, **kwargs):
        return _make_series(rng, *args, **kwargs)

    return [
        *make_series("PLAIN", WEEKDAYS),
        *make_series(
            "WEEKENDS",
            ALL_DAYS[:500],
            faults={13: None, 16: None},
            volume=5_000_000_000,
        ),
        *make_series("SUSPENDED", WEEKDAYS[:150] + WEEKDAYS[230:]),
        *make_series(
            "HOLES",
            WEEKDAYS,
            faults={
                0: None,
                90: NAN,
                91: None,
                92: None,
                300: NAN,
                len(WEEKDAYS) - 1: None,
            },
        ),
        *make_series("ZERO", WEEKDAYS[:300], faults={201: 0.0}, volume=10),
        *make_series("NEGATIVE", WEEKDAYS, faults={250: -1.5, 251: -3.0}, volume=20),
        *make_series("INFINITE", WEEKDAYS[:200], faults={51: INF}, volume=30),
        *make_series("FLAT RUN", WEEKDAYS, faults=dict.fromkeys(range(200, 290), 0.1)),
        *make_series("CONSTANT", WEEKDAYS[:330], prices=[0.1] * 330),
        *make_series("UNTRADED", WEEKDAYS[:40], volume=0),
        *make_series("UNPRICED", WEEKDAYS[:40], prices=[None] * 40),
        *make_series("SINGLE", WEEKDAYS[300:301], volume=7),
        *make_series("OIL=F", WEEKDAYS[:30]),
        *make_series(
            "EDGES",
            [date(2014, 12, 31), date(2015, 12, 31), date(2016, 1, 1), *_RANGE_END],
            volume=9,
        ),
        *(
            row
            for symbol in EDGE_CASE_SYMBOLS
            for row in make_series(symbol, WEEKDAYS[270:278])
        ),
    ]


_RANGE_END = [date(2025, 11, 12), date(2025, 11, 13)]


def _make_market_bars(rng):
    def make_series(symbol, skip_every, **kwargs):
        days = [day for i, day in enumerate(WEEKDAYS[3:]) if (i + 1) % skip_every]
        return _make_series(
            rng,
            symbol,
            [date(2015, 12, 31), date(2016, 1, 1), *days, *_RANGE_END],
            **kwargs,
        )

    volatility_index = np.round(
        np.exp(rng.normal(math.log(19), 0.25, len(WEEKDAYS) + 4))
    ).tolist()
    return [
        *make_series("^HOME", 41, faults={30: None}),
        *make_series("^WORLD", 53, faults={70: NAN}),
        *make_series("OIL=F", 67),
        *make_series("FX=X", 97, volume=0),
        *make_series("^FEAR", 53, prices=volatility_index, faults={410: NAN}),
        *make_series("CRUDE=F", 67, faults={100: -37.0, 101: -2.0}),
    ]


def _make_observations(rng):
    rate_days = [date(2015, 12, 30), *WEEKDAYS[5:200], *WEEKDAYS[215:540]]
    rates = [10 + 0.25 * (i // 45 % 4) for i in range(len(rate_days))]
    rates[60], rates[330] = None, NAN
    month_starts = [day for day in ALL_DAYS if day.day == 1]

    def make_noisy_series(name, days):
        return [
            (name, day, (None, NAN)[i % 2] if i % 7 == 3 else float(rng.normal()))
            for i, day in enumerate(days)
        ]

    return [
        *(("policy_rate", day, rate) for day, rate in zip(rate_days, rates)),
        *make_noisy_series("Policy_Rate", month_starts),
        *make_noisy_series("inflation", month_starts[:8] + month_starts[10:]),
        *make_noisy_series("activity", ALL_DAYS[2::7]),
        *make_noisy_series("reserves", WEEKDAYS[:100] + WEEKDAYS[160:]),
        *make_noisy_series("jobless", month_starts[6:15]),
        *make_noisy_series("only_nulls", month_starts[:4])[3:],
    ]


def _make_feed(rng):
    def make_series(symbol, length, start, mean_gap_seconds, faults=None, **kwargs):
        times = [
            start + timedelta(seconds=int(s))
            for s in np.cumsum(rng.geometric(1 / mean_gap_seconds, length))
        ]
        prices = np.round(generate_random_walk(rng, length, step=0.002), 1).tolist()
        rows = _make_series(
            rng, symbol, times, kwargs.pop("prices", prices), faults, **kwargs
        )
        delays = [
            int(rng.integers(250_000)) if rng.random() < 0.04 else 1 + i % 3
            for i in range(length)
        ]
        return [
            (*row, row[1] + timedelta(seconds=delay))
            for row, delay in zip(rows, delays)
        ]

    # The feed spans the start of US daylight saving time, when clocks skip an hour.
    start = datetime(2023, 3, 9, 22)
    invalid_prices = {
        int(i): (None, NAN, 0.0, -4.0)[i % 4] for i in rng.integers(900, size=25)
    }
    rows = [
        *make_series(
            "HOME=F",
            3200,
            start,
            200,
            invalid_prices | dict.fromkeys(range(1200, 1300), 50.0),
        ),
        *make_series(
            "PLAIN", 900, start - timedelta(hours=3), 700, invalid_prices | {5: INF}
        ),
        *make_series("BURST", 400, start + timedelta(days=2), 2),
        *make_series("CONSTANT", 300, start, 900, prices=[0.1] * 300),
        *make_series("UNPRICED", 30, start, 900, prices=[None] * 30),
        *make_series("UNTRADED", 30, start, 900, volume=0),
        *make_series("HOLES", 1, datetime(2022, 5, 10, 12), 1),
    ]
    same_timestamp_rows = [("SINGLE", *row[1:]) for row in rows[100:160]]
    return [*rows, *same_timestamp_rows, *rows[::50], *[rows[2000]] * 40]


def _make_downloads(daily_bars):
    def make_download(download_id, day, rows):
        return [(download_id, *row, datetime(2024, 4, day)) for row in rows]

    def get_stored_bars(symbol):
        return [row for row in daily_bars if row[0] == symbol]

    def make_bars(symbol, dates, price, volume=100):
        return [(symbol, day, *make_bar(price, volume)) for day in dates]

    rows = [
        *make_download(9, 1, get_stored_bars("PLAIN")[-30:]),
        *make_download(3, 2, make_bars("PLAIN", WEEKDAYS[-5:], 61.5)),
        *make_download(4, 2, make_bars("PLAIN", [*WEEKDAYS[-2:], None], 62.5)),
        *make_download(5, 1, get_stored_bars("HOLES")[80:100]),
        *make_download(6, 1, make_bars("SUSPENDED", WEEKDAYS[150:170], 1e-7, 10**7)),
        *make_download(7, 1, make_bars("SINGLE", WEEKDAYS[300:301], 3.0)),
        *make_download(8, 3, make_bars("SINGLE", WEEKDAYS[300:301], NAN)),
        *make_download(10, 1, make_bars("NEW", WEEKDAYS[400:420], 12.0)),
        *make_download(2, 5, make_bars("NEW", WEEKDAYS[410:415], 12.0, 0)),
        *make_download(11, 1, make_bars("NEW IDLE", WEEKDAYS[400:403], 1.0, 0)),
        *make_download(12, 1, make_bars("UNDATED", [None], 1.0)),
        *make_download(13, 1, make_bars("A=F", WEEKDAYS[270:274], 1.0)),
        *make_download(14, 1, make_bars("A_F", WEEKDAYS[270:276], 2.0)),
        *make_download(15, 1, make_bars("50% +ação", WEEKDAYS[270:272], 2.0)),
        *make_download(16, 1, make_bars("^HOME", WEEKDAYS[20:30], 99.0)),
    ]
    return rows + rows[::9]


def _make_cache_files():
    suffix = "_2023-01-01_2023-12-31.csv"
    header = "Date,Adj Close,Volume"
    corrupt_lines = [
        header,
        "2023-02-30,1.5,10",
        "0000-01-01,1.5,10",
        "2023-2-3,1.5,10",
        " 2023-02-03,1.5,10",
        "2023-02-03,NaN,10",
        "2023-02-03,1.5d,10",
        "2023-02-03,1.5,10.5",
        "2023-02-03,1.5,9223372036854775808",
        "2023-02-03,1.5,10,",
        "2023-02-03,1.5",
        " ",
        "2023-02-06,1.5,10\r",
    ]
    file_contents = {
        f"PLAIN{suffix}": f"{header}\n2023-01-02,10.5,100\n2023-01-03,,\n2023-01-03,-1e-05,9223372036854775807.0\n",
        "PLAIN_2015-01-01_2025-11-13.csv": "\r\nVolume,Open,Date,Adj Close\r\n7,x,2023-01-03,\r\n\r\n8.0,,1999-01-04,2",
        "PLAIN_2023-01-02_2023-01-09.csv": f"{header}\n2023-01-02,10.25,101\n",
        f"CORRUPT{suffix}": "\n".join([header, "2023-02-01,1.5,10", *corrupt_lines]),
        f"_X_F{suffix}": f"{header}\n2024-02-29,1,1\n",
        f"a/b 50%+ç{suffix}": f"{header}\n2023-05-05,1,1\n",
        f"NULL{suffix}": None,
        f"EMPTY{suffix}": "",
        f"BLANK{suffix}": "\n\r\n",
        f"HEADER{suffix}": header,
        f"NO_PRICE{suffix}": "Date,Close,Volume\n2023-01-02,1,1\n",
        f"NO_DATE{suffix}": "Datetime,Adj Close,Volume\n2023-01-02,1,1\n",
        f"LEFTOVER{suffix}.tmp": f"{header}\n2023-01-02,1,1\n",
        suffix: f"{header}\n2023-01-02,1,1\n",
    }
    return [
        (name, text, datetime(2024, 1, 1 + (i == 1)))
        for i, (name, text) in enumerate(file_contents.items())
    ]


def _make_requests():
    year_range = (date(2023, 1, 1), date(2023, 12, 31))
    default_range = (None, None)
    cached_symbols = [
        "PLAIN",
        "^PLAIN",
        "CORRUPT",
        "=X=F",
        "NULL",
        "EMPTY",
        "HEADER",
        "NO_PRICE",
        "NO_DATE",
    ]
    requests = [
        *(
            (symbol, *year_range)
            for symbol in [
                *cached_symbols,
                "^A_F",
                "A=F",
                "A_F",
                "50% +ação",
                "PLAIN ",
                "plain",
                "",
                None,
            ]
        ),
        *(
            (symbol, *default_range)
            for symbol in [
                "PLAIN",
                "EDGES",
                "OIL=F",
                "UNDATED",
                "SINGLE",
                "UNKNOWN",
                None,
            ]
        ),
        *(("^HOME", WEEKDAYS[i], WEEKDAYS[i + i % 9]) for i in range(90)),
        *[("NEW", WEEKDAYS[405], None)] * 3,
        ("NEW", WEEKDAYS[415], WEEKDAYS[405]),
    ]
    return [(i, *request, datetime(2024, 5, 1)) for i, request in enumerate(requests)]


def _make_specs():
    specs = [
        (
            "PLAIN",
            "own",
            ["^HOME", None, "^HOME", "HOLES", "OIL=F"],
            ["policy_rate", "inflation", None],
            None,
            None,
        ),
        (
            "PLAIN",
            "Volume",
            ["PLAIN", "UNKNOWN"],
            ["unknown", "Policy_Rate"],
            date(2022, 3, 15),
            date(2022, 9, 1),
        ),
        (
            "HOLES",
            'a,"b"\nc',
            ["UNTRADED", "CRUDE=F"],
            ["jobless", "activity"],
            date(2022, 8, 30),
            None,
        ),
        (
            "PLAIN",
            "late",
            None,
            ["jobless", "policy_rate"],
            date(2023, 6, 1),
            date(2026, 1, 1),
        ),
        (
            "PLAIN",
            "outage",
            [],
            ["policy_rate", "reserves"],
            WEEKDAYS[203],
            date(2023, 1, 31),
        ),
        ("PLAIN", "ends on first observation", [], ["jobless"], None, date(2022, 7, 1)),
        ("PLAIN", "ends before it", [], ["jobless"], None, date(2022, 6, 30)),
        ("PLAIN", "never complete", ["UNPRICED"], ["only_nulls"], None, None),
        ("PLAIN", "reversed", ["^HOME"], None, date(2023, 1, 1), date(2022, 1, 1)),
        ("EDGES", "edges", ["^HOME"], ["policy_rate"], None, None),
        ("OIL=F", "in both tables", ["OIL=F"], [], None, None),
        ("UNKNOWN", "nobody", ["^HOME"], ["policy_rate"], None, None),
        ("^HOME", "not a target", ["^WORLD"], None, None, None),
        *(
            ("WEEKENDS", "popular", ["^HOME"], None, ALL_DAYS[i], ALL_DAYS[i + 9])
            for i in range(70)
        ),
    ]
    return [(i, *spec) for i, spec in enumerate(specs)]

"""The input tables and their schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

BAR_VALUES = ("open_px", "high_px", "low_px", "close_px", "adj_close", "volume")
BAR_FIELDS = "open_px double, high_px double, low_px double, close_px double, adj_close double, volume bigint"

SCHEMAS = {
    "daily_bars": f"symbol string, dt date, {BAR_FIELDS}",
    "market_bars": f"symbol string, dt date, {BAR_FIELDS}",
    "indicator_obs": "series_name string, dt date, obs_value double",
    "intraday_bars": f"symbol string, ts timestamp_ntz, {BAR_FIELDS}, received_at timestamp_ntz",
    "bar_downloads": f"download_id bigint, symbol string, dt date, {BAR_FIELDS}, fetched_at timestamp_ntz",
    "cache_files": "file_name string, csv_text string, saved_at timestamp_ntz",
    "download_requests": "request_id bigint, symbol string, start_date date, end_date date, requested_at timestamp_ntz",
    "dataset_specs": (
        "spec_id bigint, target_symbol string, target_name string, aux_symbols array<string>, "
        "indicator_names array<string>, start_date date, end_date date"
    ),
}


@dataclass(frozen=True)
class Tables:
    """Reads the Parquet tables at `{folder}/{name}.parquet`. Explicit schemas avoid schema inference jobs."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def daily_bars(self) -> DataFrame:
        """The daily history of the target instruments, one row per symbol and date."""
        return self.read("daily_bars")

    @property
    def market_bars(self) -> DataFrame:
        """The daily history of shared market series, one row per symbol and date."""
        return self.read("market_bars")

    @property
    def stored_bars(self) -> DataFrame:
        """The union of `market_bars` and `daily_bars`. For a symbol in both, `market_bars` takes precedence."""
        market = self.market_bars
        return market.unionByName(
            self.daily_bars.join(
                market.select("symbol").distinct(), "symbol", "left_anti"
            )
        )

    @property
    def indicator_obs(self) -> DataFrame:
        """Economic indicators, one row per series and observation date."""
        return self.read("indicator_obs")

    @property
    def intraday_bars(self) -> DataFrame:
        """The feed of one-second bars. Rows with the same symbol and timestamp are duplicates."""
        return self.read("intraday_bars")

    @property
    def bar_downloads(self) -> DataFrame:
        """Raw daily bars from the provider, including overlaps, restatements and null dates."""
        return self.read("bar_downloads")

    @property
    def cache_files(self) -> DataFrame:
        """The cached CSV downloads, one row per file."""
        return self.read("cache_files")

    @property
    def download_requests(self) -> DataFrame:
        """Download requests, each for one symbol's bars over a date range."""
        return self.read("download_requests")

    @property
    def dataset_specs(self) -> DataFrame:
        """The build parameters of each user-requested dataset."""
        return self.read("dataset_specs")

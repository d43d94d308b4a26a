"""Exchange rates: landed responses to validated quotes, resolved rate sets and the cache.

A response is valid when its JSON ``rates`` object holds ``USD`` and ``EUR``
as finite, non-zero numbers (units of the currency per rouble).  A fetch then
uses, in order: its own live rates, the last good set before it (the cache),
or the built-in defaults.  Sets are whole: values never mix fetches.

The feed is ordered by ``(fetched_at, fetch_id)``; "last good set before" is a
forward fill along that order, done with range buckets rather than one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from officeflow import config
from officeflow.functions import json as J
from officeflow.functions.numbers import fixed_plain
from officeflow.functions.ordering import carry_forward, with_neighbours

SET_FIELDS = ("usd_to_rub", "eur_to_rub", "usd_to_eur")
RESOLVED_COLUMNS = ("fetch_id", "fetched_at", "source", *SET_FIELDS, "from_fetch_id")


def _finite_nonzero(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))) & (x != F.lit(0.0))


def payload_quotes(payload: Column) -> tuple[Column, Column, Column]:
    """``(valid, usd_quote, eur_quote)`` of a landed response body."""
    rates = J.members(payload, "rates struct<USD: variant, EUR: variant>")["rates"]
    usd, eur = J.number(rates["USD"]), J.number(rates["EUR"])
    valid = _finite_nonzero(usd) & _finite_nonzero(eur)
    return F.coalesce(valid, F.lit(False)), usd, eur


def ingest(feed: DataFrame) -> DataFrame:
    """One row per fetch with ``valid`` and the USD and EUR quotes per rouble.

    ``feed`` holds one row per fetch_id.  Invalid payloads are kept, flagged.
    """
    valid, usd, eur = payload_quotes(F.col("payload"))
    return feed.select("fetch_id", "fetched_at", valid.alias("valid"),
                       F.when(valid, usd).alias("usd_quote"),
                       F.when(valid, eur).alias("eur_quote"))


def rejected_responses(feed: DataFrame) -> DataFrame:
    """The responses that give no rates, as they came."""
    return feed.where(~payload_quotes(F.col("payload"))[0])


def invert(ingested: DataFrame) -> DataFrame:
    """Rouble prices of one dollar and one euro from the quotes of valid fetches."""
    return ingested.where("valid").select(
        "fetch_id",
        (F.lit(1.0) / F.col("usd_quote")).alias("usd_to_rub"),
        (F.lit(1.0) / F.col("eur_quote")).alias("eur_to_rub"))


def with_cross_rate(inverted: DataFrame) -> DataFrame:
    """Add ``usd_to_eur = usd_to_rub / eur_to_rub`` from the inverted prices."""
    return inverted.withColumn("usd_to_eur", F.col("usd_to_rub") / F.col("eur_to_rub"))


def live_sets(ingested: DataFrame) -> DataFrame:
    """Every fetch with its own rate set when valid (NULL set otherwise)."""
    usd_to_rub = F.lit(1.0) / F.col("usd_quote")
    eur_to_rub = F.lit(1.0) / F.col("eur_quote")
    return ingested.select(
        "fetch_id", "fetched_at", "valid",
        F.when(F.col("valid"), usd_to_rub).alias("usd_to_rub"),
        F.when(F.col("valid"), eur_to_rub).alias("eur_to_rub"),
        F.when(F.col("valid"), usd_to_rub / eur_to_rub).alias("usd_to_eur"))


def default_set() -> dict[str, float]:
    return {"usd_to_rub": config.DEFAULT_USD_TO_RUB, "eur_to_rub": config.DEFAULT_EUR_TO_RUB,
            "usd_to_eur": config.DEFAULT_USD_TO_EUR}


def resolve_basic(ingested: DataFrame) -> DataFrame:
    """Live rates for a valid fetch, else the defaults; no cache tier."""
    live = live_sets(ingested)
    d = default_set()
    return live.select(
        "fetch_id", "fetched_at",
        F.when(F.col("valid"), F.lit("live")).otherwise(F.lit("default")).alias("source"),
        *[F.when(F.col("valid"), F.col(k)).otherwise(F.lit(d[k])).alias(k) for k in SET_FIELDS])


def resolve(ingested: DataFrame, order: tuple[str, ...] = ("fetched_at", "fetch_id")) -> DataFrame:
    """Live, else the last good set earlier in ``order``, else the defaults.

    The default order is fetch time then fetch id; a stream resolves in landing
    order by passing ``("fetch_id",)``.
    """
    return finish_resolution(resolve_timeline(live_sets(ingested), order))


def resolve_timeline(live: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Carry the last valid set along ``order`` over rows of :func:`live_sets`."""
    good = F.when(F.col("valid"), F.struct(
        F.col("fetch_id").alias("from_fetch_id"), *[F.col(k) for k in SET_FIELDS]))
    return carry_forward(live.withColumn("_good", good), [F.col(c).asc() for c in order],
                         "_good", "_last_good")


def finish_resolution(filled: DataFrame) -> DataFrame:
    """Turn ``valid`` and the carried ``_last_good`` struct into the resolved columns."""
    d = default_set()
    has = F.col("_last_good").isNotNull()
    source = (F.when(F.col("valid"), F.lit("live"))
              .when(has, F.lit("cache")).otherwise(F.lit("default")))
    extra = [c for c in ("_carrier",) if c in filled.columns]
    return filled.select(
        "fetch_id", "fetched_at", source.alias("source"), *extra,
        *[F.when(has, F.col(f"_last_good.{k}")).otherwise(F.lit(d[k])).alias(k)
          for k in SET_FIELDS],
        F.col("_last_good.from_fetch_id").alias("from_fetch_id"))


def current_from_feed(ingested: DataFrame) -> DataFrame:
    """The current set straight from ingested fetches, without resolving every fetch.

    The last fetch resolves to its own set when valid, else to the newest
    valid set (every valid fetch precedes it), else to the defaults.  Two
    partial aggregates give that, so no ordering of the feed is needed.
    """
    live = live_sets(ingested)
    by_order = F.struct("fetched_at", "fetch_id")
    good = F.when(F.col("valid"), F.struct(F.col("fetch_id").alias("from_fetch_id"),
                                           *[F.col(k) for k in SET_FIELDS]))
    picked = live.agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "valid"), by_order).alias("last"),
        F.max_by(good, F.when(F.col("valid"), by_order)).alias("_last_good"))
    return picked.select(
        F.col("last.fetch_id").alias("fetch_id"), F.col("last.fetched_at").alias("fetched_at"),
        F.coalesce(F.col("last.valid"), F.lit(False)).alias("valid"), "_last_good")


def current_set_from_feed(ingested: DataFrame) -> DataFrame:
    """Exactly one row: the current rate set (defaults for an empty feed)."""
    d = default_set()
    row = current_from_feed(ingested)
    has = F.col("_last_good").isNotNull()
    source = (F.when(F.col("valid"), F.lit("live"))
              .when(has, F.lit("cache")).otherwise(F.lit("default")))
    return row.select(
        "fetch_id", "fetched_at", source.alias("source"),
        *[F.when(has, F.col(f"_last_good.{k}")).otherwise(F.lit(d[k])).alias(k) for k in SET_FIELDS],
        F.col("_last_good.from_fetch_id").alias("from_fetch_id"))


def current_set(resolved: DataFrame) -> DataFrame:
    """Exactly one row: the resolution of the last fetch, or the defaults for an empty feed."""
    last = resolved.agg(F.max_by(F.struct(*RESOLVED_COLUMNS),
                                 F.struct("fetched_at", "fetch_id")).alias("r"))
    d = default_set()
    return last.select(
        F.col("r.fetch_id").alias("fetch_id"), F.col("r.fetched_at").alias("fetched_at"),
        F.coalesce(F.col("r.source"), F.lit("default")).alias("source"),
        *[F.coalesce(F.col(f"r.{k}"), F.lit(d[k])).alias(k) for k in SET_FIELDS],
        F.col("r.from_fetch_id").alias("from_fetch_id"))


def newest_valid(ingested: DataFrame) -> DataFrame:
    """The cache content: the newest valid set by fetch time, then id; empty if none."""
    return newest_valid_by(live_sets(ingested).where("valid"), ("fetched_at", "fetch_id"))


def newest_valid_by(good: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """The last row of valid sets ``good`` in ``order``; empty if there is none."""
    newest = good.agg(F.max_by(F.struct("fetch_id", "fetched_at", *SET_FIELDS),
                               F.struct(*order)).alias("r"))
    return newest.where(F.col("r").isNotNull()).select(
        "r.fetch_id", "r.fetched_at", *[f"r.{k}" for k in SET_FIELDS])


def summary_line(resolved: DataFrame) -> DataFrame:
    """The converter's rate line for every resolved fetch."""
    text = F.concat(
        F.lit("1 USD = "), fixed_plain("usd_to_rub", 2), F.lit(" RUB  |  1 EUR = "),
        fixed_plain("eur_to_rub", 2), F.lit(" RUB  |  1 USD = "), fixed_plain("usd_to_eur", 3),
        F.lit(" EUR"))
    return resolved.select("fetch_id", "source", text.alias("summary"))


def by_day(resolved: DataFrame) -> DataFrame:
    """The rates in effect at the end of each day from the first fetch to the last, no day missing."""
    last = resolved.groupBy(F.to_date("fetched_at").alias("day")).agg(F.max_by(
        F.struct("fetch_id", "source", *SET_FIELDS), F.struct("fetched_at", "fetch_id")).alias("r"))
    days = last.agg(F.min("day").alias("first"), F.max("day").alias("last")) \
        .select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row for each day of the calendar, however many fetches there are.
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(last, "day", "left").select("day", F.last("r", ignorenulls=True).over(until).alias("r")) \
        .select("day", "r.*")


def _middle(values: Column) -> Column:
    """The median of a short array; of an even number, the mean of the middle two."""
    ordered, size = F.array_sort(values), F.size(values)
    upper = F.get(ordered, F.floor(size / 2).cast("int"))
    return F.when(size % 2 == 1, upper).otherwise((F.get(ordered, F.floor(size / 2).cast("int") - 1) + upper) / 2)


def implausible(ingested: DataFrame, neighbours: int = 4, factor: float = 2.0) -> DataFrame:
    """Ids of valid fetches with a price out of line with the fetches around them.

    A price is out of line if it is more than ``factor`` times above or below the median over
    the fetch itself and ``neighbours`` valid fetches on each side, fewer at the ends.
    """
    prices = ("usd_to_rub", "eur_to_rub")
    good = live_sets(ingested).where("valid").select("fetch_id", "fetched_at", *prices)
    near = with_neighbours(good, [F.col("fetched_at").asc(), F.col("fetch_id").asc()], prices, "near", neighbours)
    usd, eur = ((F.col(p) < F.col(f"{p}_middle") / factor) | (F.col(p) > F.col(f"{p}_middle") * factor)
                for p in prices)
    return near.withColumns({f"{p}_middle": _middle(F.col(f"near.{p}")) for p in prices}) \
        .where(usd | eur).select("fetch_id")


def replacements(ingested: DataFrame, suspects: DataFrame) -> DataFrame:
    """For each fetch that resolves to a suspect one, the rates it resolves to without the suspects."""
    marked = ingested.join(suspects.withColumn("_suspect", F.lit(True)), "fetch_id", "left")
    trusted = resolve(marked.withColumn("valid", F.col("valid") & F.col("_suspect").isNull())).select(
        "fetch_id", F.col("source").alias("new_source"), "usd_to_rub", "eur_to_rub")
    misled = resolve(ingested).select("fetch_id", F.col("from_fetch_id").alias("suspect_fetch_id")) \
        .join(suspects.select(F.col("fetch_id").alias("suspect_fetch_id")), "suspect_fetch_id")
    return misled.join(trusted, "fetch_id")


def dimension(currencies: DataFrame, usd_to_rub: float, eur_to_rub: float) -> DataFrame:
    """Convertible currencies with their current rouble price; RUB is exactly 1.0."""
    rate = (F.when(F.col("code") == "USD", F.lit(float(usd_to_rub)))
            .when(F.col("code") == "EUR", F.lit(float(eur_to_rub)))
            .when(F.col("code") == config.BASE_CURRENCY, F.lit(1.0)))
    return (currencies.where(F.col("code").isin(*config.CONVERTIBLE))
            .select("code", "name", rate.alias("rate_to_rub")))


# ---------------------------------------------------------------- cache files

def read_cache_files(files: DataFrame, *also: str) -> DataFrame:
    """Rate-cache files with ``accepted``, their three rates and the columns ``also``.

    Accepted when the body is a JSON object whose three members are JSON
    numbers; extra members are ignored.
    """
    caches = files.where(F.col("path").endswith("/rates_cache.json"))
    v = J.members("body", ", ".join(f"{k} variant" for k in SET_FIELDS))
    rates = {k: J.number(v[k]) for k in SET_FIELDS}
    accepted = F.coalesce(
        rates["usd_to_rub"].isNotNull() & rates["eur_to_rub"].isNotNull()
        & rates["usd_to_eur"].isNotNull(), F.lit(False))
    return caches.select("file_id", "path", "modified_at", accepted.alias("accepted"),
                         *[F.when(accepted, rates[k]).alias(k) for k in SET_FIELDS], *also)


def newest_per_path(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The version with the latest modified_at (ties: larger file_id) per path.

    A partial aggregate: a path with very many versions is reduced map-side.
    """
    pick = F.max_by(F.struct(*columns), F.struct("modified_at", "file_id")).alias("r")
    return rows.groupBy("path").agg(pick).select("path", *[F.col(f"r.{c}").alias(c)
                                                           for c in columns])


def offline_rates(caches: DataFrame, usd_to_rub: float, eur_to_rub: float) -> DataFrame:
    """What each installation shows without the rate service, as a ratio to the given current rates.

    ``caches`` holds the newest cache file of each path; one that was not accepted leaves
    the defaults.
    """
    d = default_set()
    usd, eur = (F.when(F.col("accepted"), F.col(k)).otherwise(d[k]) for k in ("usd_to_rub", "eur_to_rub"))
    return caches.select(
        "path", "modified_at", F.when(F.col("accepted"), "cache").otherwise("default").alias("source"),
        usd.alias("usd_to_rub"), eur.alias("eur_to_rub"),
        F.try_divide(usd, F.lit(float(usd_to_rub))).alias("usd_ratio"),
        F.try_divide(eur, F.lit(float(eur_to_rub))).alias("eur_ratio"))


def feed_health(feed: DataFrame) -> DataFrame:
    """Per day of fetch time: fetches, valid responses and the kind of each failure.

    ``no_response``: NULL or empty payload; ``not_json``: a payload that does
    not parse as JSON (error pages, time-outs, truncated bodies); ``bad_quotes``:
    JSON without finite non-zero USD and EUR numbers under ``rates``.
    """
    valid = payload_quotes(F.col("payload"))[0]
    flagged = feed.select("fetched_at", "payload", valid.alias("valid"))
    empty = F.col("payload").isNull() | (F.length("payload") == 0)
    parsed = J.is_json("payload")
    return flagged.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("valid").alias("valid"),
        F.count_if(empty).alias("no_response"),
        F.count_if(~empty & ~parsed).alias("not_json"),
        F.count_if(parsed & ~F.col("valid")).alias("bad_quotes"))

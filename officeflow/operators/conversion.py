"""Currency conversion of typed amounts, at current rates or at the rates of their time.

Every amount goes through the rouble: ``rub = amount * rate_to_rub`` of its
currency, then ``rub / rate_to_rub`` of each target, multiplying first and
dividing second, with no intermediate rounding.  The typed currency is
stripped and upper-cased; only USD, EUR and RUB convert.  Bad input blanks the
outputs instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from officeflow import config
from officeflow.functions.numbers import fixed_grouped, fixed_plain, with_amount
from officeflow.functions.ordering import carry_forward
from officeflow.functions.text import strip_ws

CONVERTED_COLUMNS = ("request_id", "session_id", "ts", "currency", "amount", "valid",
                     "usd", "eur", "rub")


def normalized_currency(col: Column | str = "currency") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(strip_ws(c))


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def priced(currency: Column, amount: Column, usd_to_rub, eur_to_rub) -> dict[str, Column]:
    """``valid``, ``usd``, ``eur`` and ``rub`` for an amount typed in ``currency``.

    The rates may be literals (a current set) or columns (a set per row).
    """
    u, e = _lit(usd_to_rub), _lit(eur_to_rub)
    valid = F.coalesce(amount.isNotNull() & currency.isin(*config.CONVERTIBLE), F.lit(False))
    rub = (F.when(currency == "USD", amount * u).when(currency == "EUR", amount * e)
           .when(currency == "RUB", amount))
    usd = F.when(currency == "USD", amount).otherwise(F.try_divide(rub, u))
    eur = F.when(currency == "EUR", amount).otherwise(F.try_divide(rub, e))
    return {"valid": valid, "usd": F.when(valid, usd), "eur": F.when(valid, eur),
            "rub": F.when(valid, rub)}


def parsed_edits(edits: DataFrame) -> DataFrame:
    """Typed amounts with the parsed ``amount`` and the normalized ``currency``."""
    return with_amount(edits, "amount_text", "amount") \
        .withColumn("currency_raw", F.col("currency")) \
        .withColumn("currency", normalized_currency("currency"))


def amount_parsing(edits: DataFrame) -> DataFrame:
    parsed = with_amount(edits, "amount_text", "amount")
    return parsed.select("request_id", "amount_text", "amount",
                         F.col("amount").isNotNull().alias("valid"))


def amount_formats(edits: DataFrame) -> DataFrame:
    """Valid amounts written plain (``8150.00``) and grouped (``8 150.00``)."""
    parsed = amount_parsing(edits).where("valid")
    return parsed.select("request_id", "amount", fixed_plain("amount").alias("plain"),
                         fixed_grouped("amount").alias("grouped"))


def convert(edits: DataFrame, usd_to_rub, eur_to_rub) -> DataFrame:
    """Each typed amount in dollars, euros and roubles at one rate set."""
    p = parsed_edits(edits)
    out = priced(F.col("currency"), F.col("amount"), usd_to_rub, eur_to_rub)
    return p.select("request_id", "session_id", "ts", "currency", "amount",
                    *[out[k].alias(k) for k in ("valid", "usd", "eur", "rub")])


def to_base(edits: DataFrame, usd_to_rub, eur_to_rub) -> DataFrame:
    converted = convert(edits, usd_to_rub, eur_to_rub)
    return converted.select("request_id", "currency", "amount", "rub")


def from_base(based: DataFrame, usd_to_rub, eur_to_rub) -> DataFrame:
    """One row per amount with a rouble value and target currency."""
    targets = F.array(
        F.struct(F.lit("USD").alias("target"), _lit(usd_to_rub).alias("rate")),
        F.struct(F.lit("EUR").alias("target"), _lit(eur_to_rub).alias("rate")),
        F.struct(F.lit("RUB").alias("target"), F.lit(1.0).alias("rate")))
    # A NULL array explodes to no rows; filtering first would let Catalyst push
    # the whole parse into a filter below the de-duplication.
    return (based.select("request_id", "rub",
                         F.explode(F.when(F.col("rub").isNotNull(), targets)).alias("t"))
            .select("request_id", F.col("t.target").alias("target"),
                    F.try_divide(F.col("rub"), F.col("t.rate")).alias("value")))


def rejects(edits: DataFrame) -> DataFrame:
    """Amounts that cannot be converted, with 'bad_amount' before 'unknown_currency'."""
    p = parsed_edits(edits)
    reason = (F.when(F.col("amount").isNull(), F.lit("bad_amount"))
              .when(~F.coalesce(F.col("currency").isin(*config.CONVERTIBLE), F.lit(False)),
                    F.lit("unknown_currency")))
    return p.where(reason.isNotNull()).select(
        "request_id", "session_id", F.col("currency_raw").alias("currency"), "amount_text",
        reason.alias("reason"))


# ---------------------------------------------------------------- captured forms

def pick_source(forms: DataFrame) -> DataFrame:
    """The first non-empty field of USD, EUR, RUB and its text as stored."""
    def filled(c: str) -> Column:
        return F.col(c).isNotNull() & (F.length(c) > 0)

    source = (F.when(filled("usd_text"), F.lit("USD")).when(filled("eur_text"), F.lit("EUR"))
              .when(filled("rub_text"), F.lit("RUB")))
    text = (F.when(filled("usd_text"), F.col("usd_text"))
            .when(filled("eur_text"), F.col("eur_text"))
            .when(filled("rub_text"), F.col("rub_text")))
    return forms.select("form_id", "session_id", source.alias("source_currency"),
                        text.alias("source_text"))


def reprice(forms: DataFrame, usd_to_rub, eur_to_rub) -> DataFrame:
    """Recompute each form from its first non-empty field; other fields are never tried."""
    picked = with_amount(pick_source(forms), "source_text", "amount")
    amount = F.col("amount")
    out = priced(F.col("source_currency"), amount, usd_to_rub, eur_to_rub)
    return picked.select("form_id", "session_id", "source_currency",
                         F.when(out["valid"], amount).alias("amount"),
                         out["usd"].alias("usd"), out["eur"].alias("eur"), out["rub"].alias("rub"))


# ---------------------------------------------------------------- rates of their time

def convert_asof(edits: DataFrame, resolved: DataFrame) -> DataFrame:
    """Price each typed amount with the rate set of the latest fetch at or before its time.

    Requests and fetches are merged into one time line ordered by (time,
    fetches before requests, id), and each request takes the last fetch's set
    before it.  Range buckets keep this exact without a cross join or a
    per-day explosion, and a burst of fetches in one instant costs nothing
    extra.  Before any fetch the defaults apply with source 'default'.
    ``edits`` may hold re-delivered copies: equal requests end up adjacent in
    the time line and all but one are dropped there.
    """
    set_struct = F.struct(
        F.col("fetch_id").alias("rate_fetch_id"), F.col("source").alias("rate_source"),
        "usd_to_rub", "eur_to_rub")
    fetches = resolved.select(
        F.col("fetched_at").alias("_t"), F.lit(0).alias("_kind"), F.col("fetch_id").alias("_id"),
        F.lit(None).cast("bigint").alias("request_id"),
        F.lit(None).cast("bigint").alias("session_id"),
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("string").alias("currency"),
        F.lit(None).cast("double").alias("amount"),
        set_struct.alias("_set"))
    # Parsed before ordering: a double and a short code travel through the
    # shuffle instead of the typed text, which can be hundreds of characters.
    requests = parsed_edits(edits).select(
        F.col("ts").alias("_t"), F.lit(1).alias("_kind"), F.col("request_id").alias("_id"),
        "request_id", "session_id", "ts", "currency", "amount",
        F.lit(None).cast(fetches.schema["_set"].dataType).alias("_set"))
    timeline = fetches.unionByName(requests)
    filled = carry_forward(timeline, [F.col("_t").asc(), F.col("_kind").asc(), F.col("_id").asc()],
                           "_set", "_in_effect", drop_repeats=("_kind", "_id"))
    asked = filled.where(F.col("_kind") == 1)
    has = F.col("_in_effect").isNotNull()
    usd_to_rub = F.when(has, F.col("_in_effect.usd_to_rub")).otherwise(
        F.lit(config.DEFAULT_USD_TO_RUB))
    eur_to_rub = F.when(has, F.col("_in_effect.eur_to_rub")).otherwise(
        F.lit(config.DEFAULT_EUR_TO_RUB))
    out = priced(F.col("currency"), F.col("amount"), usd_to_rub, eur_to_rub)
    return asked.select(
        "request_id", "session_id", "ts", "currency", "amount",
        *[out[k].alias(k) for k in ("valid", "usd", "eur", "rub")],
        F.col("_in_effect.rate_fetch_id").alias("rate_fetch_id"),
        F.coalesce(F.col("_in_effect.rate_source"), F.lit("default")).alias("rate_source"))


def restate(converted: DataFrame, resolved: DataFrame) -> DataFrame:
    """Valid conversions priced without live rates, also at the first live rates that followed.

    Takes rows of :func:`convert_asof`.  The same time line is read backwards: each
    conversion takes the last live fetch met, which is the first one after it.
    """
    live = resolved.where(F.col("source") == "live").select(
        F.col("fetched_at").alias("_t"), F.lit(1).alias("_kind"), F.col("fetch_id").alias("_id"),
        F.struct("fetch_id", "usd_to_rub", "eur_to_rub").alias("_set"))
    kept = ("request_id", "session_id", "ts", "currency", "amount", "rate_source", "usd", "eur", "rub")
    asked = converted.where(F.col("valid") & F.col("rate_source").isin("cache", "default")).select(
        F.col("ts").alias("_t"), F.lit(0).alias("_kind"), F.col("request_id").alias("_id"), *kept)
    timeline = asked.unionByName(live, allowMissingColumns=True)
    filled = carry_forward(timeline, [F.col("_t").desc(), F.col("_kind").asc(), F.col("_id").desc()],
                           "_set", "_next").where(F.col("_kind") == 0)
    new = priced(F.col("currency"), F.col("amount"), F.col("_next.usd_to_rub"), F.col("_next.eur_to_rub"))
    followed = F.col("_next").isNotNull()
    return filled.select(
        *kept[:6], *[F.col(c).alias(f"old_{c}") for c in kept[6:]], F.col("_next.fetch_id").alias("live_fetch_id"),
        *[F.when(followed, new[c]).alias(f"new_{c}") for c in kept[6:]])


def correct(converted: DataFrame, replaced: DataFrame) -> DataFrame:
    """Valid conversions priced with suspect rates, also at the rates that replace them.

    Takes rows of :func:`convert_asof` and of ``rates.replacements``.
    """
    misled = converted.where("valid").join(replaced.withColumnRenamed("fetch_id", "rate_fetch_id"), "rate_fetch_id")
    new = priced(F.col("currency"), F.col("amount"), F.col("usd_to_rub"), F.col("eur_to_rub"))
    return misled.select(
        "request_id", "session_id", "ts", "currency", "amount", "suspect_fetch_id",
        *[F.col(c).alias(f"old_{c}") for c in ("usd", "eur", "rub")], "new_source",
        *[new[c].alias(f"new_{c}") for c in ("usd", "eur", "rub")])


def display_texts(converted: DataFrame) -> DataFrame:
    """Add the grouped display texts of usd, eur and rub (NULL when not valid)."""
    return (converted.withColumn("usd_text", fixed_grouped("usd"))
            .withColumn("eur_text", fixed_grouped("eur"))
            .withColumn("rub_text", fixed_grouped("rub")))


def entry_of_texts(usd: Column | str = "usd_text", eur: Column | str = "eur_text",
                   rub: Column | str = "rub_text") -> Column:
    """``USD: U → EUR: E → RUB: R`` of the texts that :func:`display_texts` adds."""
    arrow = f" {config.HISTORY_ARROW} "
    return F.concat(F.lit("USD: "), usd, F.lit(arrow + "EUR: "), eur, F.lit(arrow + "RUB: "), rub)


def history_entry(usd: Column | str = "usd", eur: Column | str = "eur",
                  rub: Column | str = "rub") -> Column:
    """``USD: U → EUR: E → RUB: R`` with the grouped two-decimal texts."""
    return entry_of_texts(fixed_grouped(usd), fixed_grouped(eur), fixed_grouped(rub))


def session_activity(edits: DataFrame) -> DataFrame:
    """Per converter session: requests, valid amounts, rejects by reason, first and last time.

    ``edits`` holds one row per request.  A partial aggregate, so the shared
    kiosk session costs no more than any other.
    """
    p = parsed_edits(edits)
    known = F.coalesce(F.col("currency").isin(*config.CONVERTIBLE), F.lit(False))
    bad = F.col("amount").isNull()
    return p.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~bad & known).alias("valid"),
        F.count_if(bad).alias("bad_amount"),
        F.count_if(~bad & ~known).alias("unknown_currency"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))

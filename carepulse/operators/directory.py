"""Directory views: projections, filters, classification and exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.functions.hours import is_open
from carepulse.functions.text import address_part

# Facility type words tried in order against the name; the first substring
# found names the type.  '한의원' (traditional medicine) comes after '의원'
# (clinic) and is therefore never reached; the order is kept on purpose and
# can be changed by passing other rules.
FACILITY_TYPE_RULES = [
    ("병원", "병원"),   # hospital
    ("의원", "의원"),   # clinic
    ("치과", "치과"),   # dental
    ("한의원", "한의원"),  # traditional medicine
    ("약국", "약국"),   # pharmacy
]
OTHER_TYPE = "기타"  # other

DEFAULT_AT = "2026-03-05T12:00:00"


def facility_scan(facilities: DataFrame) -> DataFrame:
    """The search shape: id, names, addresses, phone, position, departments, hours."""
    return facilities.select("hpid", "name", "name_en", "addr", "addr_en", "tel", "lat", "lon",
                             "departments", "hours")


def localize(facilities: DataFrame, language: str = "en") -> DataFrame:
    """Name and address in English for language exactly 'en', else Korean."""
    lang = F.lit(language)
    en = lang == "en"
    return facilities.select(
        "hpid",
        F.when(en, F.coalesce("name_en", "name")).otherwise(F.col("name")).alias("name"),
        F.when(en, F.coalesce("addr_en", "addr")).otherwise(F.col("addr")).alias("address"),
        lang.alias("language"))


def department_filter(facilities: DataFrame, code: str = "D001") -> DataFrame:
    """Facilities whose department list holds ``code`` exactly."""
    has = F.exists("departments", lambda d: d == F.lit(code))
    return facilities.filter(F.coalesce(has, F.lit(False))).select("hpid", "name", "departments")


def emergency_filter(facilities: DataFrame) -> DataFrame:
    """Facilities whose ER flag is exactly '1' (pushed to the Parquet scan)."""
    return facilities.filter(F.col("er_flag") == "1").select("hpid", "name", "er_tel", "lat", "lon")


def facility_type(name, rules=FACILITY_TYPE_RULES, other: str = OTHER_TYPE) -> Column:
    name = F.col(name) if isinstance(name, str) else name
    expr = None
    for word, label in rules:
        cond = F.coalesce(name.contains(word), F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(other)


def facility_types(facilities: DataFrame) -> DataFrame:
    return facilities.select("hpid", facility_type("name").alias("facility_type"))


def department_counts(facilities: DataFrame) -> DataFrame:
    """Occurrences of each code across department lists (duplicates counted)."""
    return (facilities.select(F.explode("departments").alias("code"))
            .groupBy("code").agg(F.count(F.lit(1)).alias("n")))


def open_status(facilities: DataFrame, at: str = DEFAULT_AT) -> DataFrame:
    at_col = F.lit(at).cast("timestamp_ntz")
    return facilities.select("hpid", is_open("hours", at_col).alias("is_open"))


def open_clinics_by_department(facilities: DataFrame, at: str = DEFAULT_AT) -> DataFrame:
    """Per code: facilities offering it and how many of those are open at ``at``."""
    at_col = F.lit(at).cast("timestamp_ntz")
    return (facilities
            .select(F.explode(F.array_distinct("departments")).alias("code"),
                    is_open("hours", at_col).alias("open"))
            .filter(F.col("code").isNotNull())
            .groupBy("code")
            .agg(F.count(F.lit(1)).alias("n_facilities"),
                 F.count_if("open").alias("n_open")))


def with_region(df: DataFrame, addr: str = "addr") -> DataFrame:
    """Adds province and district: the first two words of the address."""
    return (df.withColumn("province", address_part(addr, 1))
            .withColumn("district", address_part(addr, 2)))


def directory_search(facilities: DataFrame, province=None, district=None, div_name=None,
                     department="D001", weekday=7, name_part=None) -> DataFrame:
    """Facilities matching every given filter; a None filter is skipped."""
    df = with_region(facilities)
    cond = F.lit(True)
    if province is not None:
        cond = cond & (F.col("province") == province)
    if district is not None:
        cond = cond & (F.col("district") == district)
    if div_name is not None:
        cond = cond & (F.col("div_name") == div_name)
    if department is not None:
        cond = cond & F.coalesce(F.exists("departments", lambda d: d == F.lit(department)),
                                 F.lit(False))
    if weekday is not None:
        slot = F.try_element_at("hours", F.lit(int(weekday)))
        o, c = slot.getField("open"), slot.getField("close")
        cond = cond & o.isNotNull() & c.isNotNull() & (o != "") & (c != "")
    if name_part is not None:
        cond = cond & F.col("name").contains(name_part)
    return (df.filter(F.coalesce(cond, F.lit(False)))
            .select("hpid", "name", "addr", "div_name", "tel", "lat", "lon"))


def _hour_field(slot: int, end: str) -> Column:
    return F.try_element_at("hours", F.lit(slot)).getField("open" if end == "s" else "close")


def facility_export(facilities: DataFrame, *more: str) -> DataFrame:
    """The feed's flat 27-field full-data layout, followed by the columns ``more``."""
    hours = [_hour_field(n, e).alias(f"dutyTime{n}{e}") for n in range(1, 9) for e in ("s", "c")]
    return facilities.select(
        "hpid", F.col("name").alias("dutyName"), F.col("addr").alias("dutyAddr"),
        F.col("div_name").alias("dutyDivNam"), F.col("er_flag").alias("dutyEryn"),
        F.col("tel").alias("dutyTel1"), F.col("er_tel").alias("dutyTel3"),
        F.col("note").alias("dutyEtc"), *hours,
        F.col("lat").alias("wgs84Lat"), F.col("lon").alias("wgs84Lon"), "rnum", *more)


def paginate(df: DataFrame, order_by: str, page_no: int = 3, size: int = 1000) -> DataFrame:
    """One 1-based page of ``df`` in the order of the key ``order_by``, with the total count.

    The keys alone are ranged and counted first.  The counts tell which ranges
    hold the page, and only rows between their bounds are read, sorted and
    numbered, so the last page costs no more than the first.  ``order_by`` has
    no nulls and no repeats.
    """
    ranges = (df.select(order_by).repartitionByRange(order_by).groupBy(F.spark_partition_id())
              .agg(F.count("*").alias("n"), F.min(order_by).alias("low"), F.max(order_by).alias("high"))
              .orderBy("low").collect())
    before, held = 0, []
    for r in ranges:
        if before < page_no * size and before + r.n > (page_no - 1) * size:
            held.append((before, r))
        before += r.n
    near = df.filter(F.col(order_by).between(held[0][1].low, held[-1][1].high)) if held else df.limit(0)
    skipped = (page_no - 1) * size - held[0][0] if held else 0
    page = near.orderBy(order_by).offset(skipped).limit(size)
    position = F.row_number().over(Window.orderBy(order_by)) + F.lit((page_no - 1) * size)
    return page.withColumn("position", position.cast("long")).withColumn("total_count", F.lit(before).cast("long"))


def truncate(facilities: DataFrame) -> DataFrame:
    """An empty directory with the stored table's columns (planned without a scan)."""
    return facilities.where(F.lit(False)).select(*schemas.FACILITY_COLUMNS)

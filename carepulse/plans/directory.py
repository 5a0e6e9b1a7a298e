"""Directory views: scans, filters, classification, exports and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators import directory
from carepulse.plans.search import open_sql
from carepulse.sources import snapshots, tables

_REGION_SQL = """
  list_filter(string_split(addr, ' '), lambda w: w <> '')[1] AS province,
  list_filter(string_split(addr, ' '), lambda w: w <> '')[2] AS district"""

FACILITY_SCAN_SQL = """
SELECT hpid, name, name_en, addr, addr_en, tel, lat, lon, departments, hours FROM facilities
"""

LOCALIZE_SQL = """
SELECT hpid, coalesce(name_en, name) AS name, coalesce(addr_en, addr) AS address, 'en' AS language
FROM facilities
"""

DEPARTMENT_FILTER_SQL = """
SELECT hpid, name, departments FROM facilities
WHERE coalesce(list_contains(departments, 'D001'), false)
"""

EMERGENCY_FILTER_SQL = """
SELECT hpid, name, er_tel, lat, lon FROM facilities WHERE er_flag = '1'
"""

FACILITY_TYPE_SQL = """
SELECT hpid, CASE WHEN contains(name, '병원') THEN '병원' WHEN contains(name, '의원') THEN '의원'
                  WHEN contains(name, '치과') THEN '치과' WHEN contains(name, '한의원') THEN '한의원'
                  WHEN contains(name, '약국') THEN '약국' ELSE '기타' END AS facility_type
FROM facilities
"""

DEPARTMENT_COUNTS_SQL = """
SELECT code, count(*) AS n FROM (SELECT unnest(departments) AS code FROM facilities) GROUP BY code
"""

OPEN_STATUS_SQL = f"""
SELECT hpid, {open_sql('hours', "TIMESTAMP '2026-03-05 12:00:00'")} AS is_open FROM facilities
"""

OPEN_CLINICS_BY_DEPARTMENT_SQL = f"""
WITH f AS (
  SELECT hpid, unnest(list_distinct(departments)) AS code,
         {open_sql('hours', "TIMESTAMP '2026-03-05 12:00:00'")} AS is_open
  FROM facilities
)
SELECT code, count(*) AS n_facilities, count(*) FILTER (WHERE is_open) AS n_open
FROM f WHERE code IS NOT NULL GROUP BY code
"""

DIRECTORY_SEARCH_SQL = """
SELECT hpid, name, addr, div_name, tel, lat, lon FROM facilities
WHERE coalesce(list_contains(departments, 'D001'), false)
  AND hours[7].open IS NOT NULL AND hours[7].close IS NOT NULL
  AND hours[7].open <> '' AND hours[7].close <> ''
"""

FACILITY_EXPORT_SQL = """
SELECT hpid, name AS dutyName, addr AS dutyAddr, div_name AS dutyDivNam, er_flag AS dutyEryn,
       tel AS dutyTel1, er_tel AS dutyTel3, note AS dutyEtc,
""" + ",\n".join(
    f"       hours[{n}].{'open' if e == 's' else 'close'} AS dutyTime{n}{e}"
    for n in range(1, 9) for e in ("s", "c")) + """,
       lat AS wgs84Lat, lon AS wgs84Lon, rnum
FROM facilities
"""

PAGINATE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY hpid) AS position, hpid, name AS dutyName,
         count(*) OVER () AS total_count
  FROM facilities)
WHERE position BETWEEN 2001 AND 3000
"""

FACILITY_TRUNCATE_SQL = """
SELECT hpid, name, name_en, addr, addr_en, div_name, er_flag, tel, er_tel, note, hours, lat, lon,
       rnum, departments FROM facilities WHERE false
"""


def facility_scan(spark: SparkSession, base: str) -> DataFrame:
    """The directory in search shape, read with its explicit schema."""
    return directory.facility_scan(tables.facilities(spark, base))


def localize(spark: SparkSession, base: str) -> DataFrame:
    """English names and addresses, falling back to Korean."""
    return directory.localize(tables.facilities(spark, base), "en")


def department_filter(spark: SparkSession, base: str) -> DataFrame:
    """Facilities offering department D001."""
    return directory.department_filter(tables.facilities(spark, base), "D001")


def emergency_filter(spark: SparkSession, base: str) -> DataFrame:
    """Facilities that run an emergency room."""
    return directory.emergency_filter(tables.facilities(spark, base))


def facility_type(spark: SparkSession, base: str) -> DataFrame:
    """Facility type from the first type word in the name."""
    return directory.facility_types(tables.facilities(spark, base))


def department_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each department code in the directory."""
    return directory.department_counts(tables.facilities(spark, base))


def open_status(spark: SparkSession, base: str) -> DataFrame:
    """Open flag of every facility on Thursday 2026-03-05 at noon."""
    return directory.open_status(tables.facilities(spark, base))


def open_clinics_by_department(spark: SparkSession, base: str) -> DataFrame:
    """Per department: facilities offering it and how many are open at noon Thursday."""
    return directory.open_clinics_by_department(tables.facilities(spark, base))


def directory_search(spark: SparkSession, base: str) -> DataFrame:
    """Facilities offering D001 with Sunday hours."""
    return directory.directory_search(tables.facilities(spark, base))


def facility_export(spark: SparkSession, base: str) -> DataFrame:
    """Full directory dump in the flat feed layout, written as JSON lines."""
    out = directory.facility_export(tables.facilities(spark, base))
    return snapshots.write_json_lines(spark, out, "facility_export")


def paginate(spark: SparkSession, base: str) -> DataFrame:
    """Page 3 (1,000 rows a page) of the export in id order, with the total."""
    export = directory.facility_export(tables.facilities(spark, base))
    return directory.paginate(export, "hpid", 3, 1000).select("position", "hpid", "dutyName",
                                                              "total_count")


def facility_truncate(spark: SparkSession, base: str) -> DataFrame:
    """Publish an empty directory snapshot; bed status is not touched."""
    stored = tables.facilities(spark, base)
    return snapshots.write_snapshot(spark, directory.truncate(stored), "facilities")

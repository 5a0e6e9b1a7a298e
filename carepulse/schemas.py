"""Explicit schemas of the stored tables and of the feed items.

Reading with a declared schema keeps scans stable when files drift and
lets Parquet prune columns without inferring anything.
"""

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
TS = T.TimestampNTZType()

HOURS = T.ArrayType(T.StructType([T.StructField("open", S), T.StructField("close", S)]))
DEPARTMENTS = T.ArrayType(S)

# The fourteen bed counters, available/baseline pairs in feed order:
# general ER, paediatric, operating room, inpatient, trauma ICU,
# trauma inpatient, trauma resuscitation.
BED_COUNTERS = [
    "hvec", "hvs01", "hv28", "hvs02", "hvoc", "hvs22", "hvgc", "hvs38",
    "hv9", "hvs14", "hv38", "hvs21", "hv60", "hvs60",
]
BEDS = T.StructType([T.StructField(c, I) for c in BED_COUNTERS])


def _struct(fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


FACILITY_FIELDS = [
    ("hpid", S), ("name", S), ("name_en", S), ("addr", S), ("addr_en", S),
    ("div_name", S), ("er_flag", S), ("tel", S), ("er_tel", S), ("note", S),
    ("hours", HOURS), ("lat", D), ("lon", D), ("rnum", S), ("departments", DEPARTMENTS),
]
FACILITIES = _struct(FACILITY_FIELDS)
FACILITY_COLUMNS = [n for n, _ in FACILITY_FIELDS]

BED_STATUS = _struct([("hpid", S), ("name", S), ("er_tel", S), ("updated_at", TS), ("beds", BEDS)])
BED_STATUS_COLUMNS = BED_STATUS.fieldNames()

FEED_PAGES = _struct([
    ("page_id", L), ("feed", S), ("run_id", L), ("qd", S), ("page_no", I),
    ("fetched_at", TS), ("raw", S),
])

FACILITY_EDITS = _struct([("edit_id", L), ("submitted_at", TS)] + FACILITY_FIELDS + [("is_open", B)])
FACILITY_STAGING = _struct([("seq", L), ("staged_at", TS)] + FACILITY_FIELDS)

SEARCH_REQUESTS = _struct([
    ("request_id", L), ("received_at", TS), ("route", S), ("origin", S),
    ("lat", D), ("lng", D), ("department", S), ("language", S), ("at_raw", S),
    ("radius_km", D), ("hpid", S),
])

CHAT_REQUESTS = _struct([
    ("request_id", L), ("received_at", TS), ("message", S),
    ("messages", T.ArrayType(_struct([("role", S), ("content", S)]))),
])
MODEL_REPLIES = _struct([("reply_id", L), ("kind", S), ("request_id", L), ("raw", S)])
TRANSLATION_REPLIES = _struct([("reply_id", L), ("hpid", S), ("field", S), ("source", S), ("raw", S)])

CLINIC_ANSWERS = _struct([
    ("request_id", L), ("hpid", S), ("rank", I), ("name", S), ("address", S), ("language", S), ("tel", S),
    ("lat", D), ("lon", D), ("distance_km", D), ("is_open", B), ("hours", HOURS),
])

TABLES = {
    "facilities": FACILITIES,
    "bed_status": BED_STATUS,
    "feed_pages": FEED_PAGES,
    "facility_edits": FACILITY_EDITS,
    "facility_staging": FACILITY_STAGING,
    "search_requests": SEARCH_REQUESTS,
    "chat_requests": CHAT_REQUESTS,
    "model_replies": MODEL_REPLIES,
    "translation_replies": TRANSLATION_REPLIES,
}

# Directory feed item fields (the 30-field directory layout), text unless noted.
HOUR_FIELDS = [f"dutyTime{n}{e}" for n in range(1, 9) for e in ("s", "c")]
DIRECTORY_TEXT_FIELDS = [
    "hpid", "dutyName", "dutyNameEn", "dutyAddr", "dutyAddrEn", "dutyDivNam",
    "dgidIdNam", "dutyEryn", "dutyTel1", "dutyTel3", "dutyEtc",
] + HOUR_FIELDS
DIRECTORY_NUMBER_FIELDS = ["wgs84Lat", "wgs84Lon"]
DIRECTORY_ITEM_FIELDS = DIRECTORY_TEXT_FIELDS + DIRECTORY_NUMBER_FIELDS + ["rnum"]

# Full dump item fields (the 27-field layout), text but for the position.
FULL_TEXT_FIELDS = ["hpid", "dutyName", "dutyAddr", "dutyDivNam", "dutyEryn", "dutyTel1", "dutyTel3",
                    "dutyEtc", *HOUR_FIELDS, "rnum"]

# Nearby lookup item fields; the distance in km is a number.
NEARBY_TEXT_FIELDS = ["hpid", "dutyName", "dutyTel3"]

# Bed feed item fields.
BED_TEXT_FIELDS = ["hpid", "dutyName", "dutyTel3", "hvidate", "rnum"]

# Detail item fields (the 39-field detail layout, all text).
DETAIL_FIELDS = (["hpid", "dgidIdName", "dutyAddr", "dutyEryn", "dutyHano", "dutyHayn", "dutyMapimg",
                  "dutyName", "dutyTel1", "dutyTel3"]
                 + [f"dutyTime{n}{e}" for n in range(1, 7) for e in ("s", "c")]
                 + ["hpbdn", "hperyn", "hpgryn", "hpopyn", "hvec", "hvgc", "hvicc", "hvoc"]
                 + [f"MKioskTy{n}" for n in range(7, 12)]
                 + ["postCdn1", "postCdn2", "wgs84Lat", "wgs84Lon"])

"""Declared schemas of the tables and streams the jobs read and write.

Nothing is inferred from data: every read names its schema.
"""

from pyspark.sql import types as T

TAPS = T.StructType([
    T.StructField("tap_id", T.LongType()),
    T.StructField("tapped_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reader_id", T.StringType()),
    T.StructField("ticket_type", T.IntegerType()),
    T.StructField("function_code", T.StringType()),
    T.StructField("validations", T.IntegerType()),
])

# The bulk loader's 8-column record.
VALIDATION_HISTORY = T.StructType([
    T.StructField("id_titre", T.IntegerType()),
    T.StructField("id_lecteur", T.StringType()),
    T.StructField("id_function", T.StringType()),
    T.StructField("id_jour", T.IntegerType()),
    T.StructField("id_tranche", T.IntegerType()),
    T.StructField("h_validation", T.StringType()),
    T.StructField("mois", T.IntegerType()),
    T.StructField("nbre_validation", T.IntegerType()),
])

# The paced generator's 7-column record.
VALIDATIONS = T.StructType([
    T.StructField("id_titretransport", T.IntegerType()),
    T.StructField("id_lecteurcarte", T.StringType()),
    T.StructField("id_type_transport", T.StringType()),
    T.StructField("id_date", T.IntegerType()),
    T.StructField("id_tranchehoraire", T.IntegerType()),
    T.StructField("h_validation", T.StringType()),
    T.StructField("nbr_validation", T.IntegerType()),
])

READERS = T.StructType([
    T.StructField("id_lecteur", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("line_code", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("in_service_since", T.DateType()),
])

WEB_HITS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
])

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("sentiment_label", T.IntegerType()),
])

LEXICONS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

LANDED_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Typed web hit, as produced by the generator.
WEB_HIT_RECORD = T.StructType([
    T.StructField("event_ms", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("ip", T.StringType()),
])

BY_NAME = {
    "taps": TAPS,
    "validation_history": VALIDATION_HISTORY,
    "validations": VALIDATIONS,
    "readers": READERS,
    "web_hits": WEB_HITS,
    "posts": POSTS,
    "lexicons": LEXICONS,
    "landed_lines": LANDED_LINES,
}

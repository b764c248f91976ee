"""Data exchange jobs: exports and imports in many formats, catalog and database tables,
plus shopper and catalogue lookups that go through SQL, user functions and clients.

Each export writes a new folder below the shared root and returns what a
consumer reads back, so the result is the proof that the format round-trips.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.scalar import title_columns
from sparkworks.session import work_path
from sparkworks.sources import files, formats
from sparkworks.sources.tables import TRANSACTION_COLUMNS, read_table

SHOPPER_SCHEMA = "user_id bigint, handle string, age int, location_id string, signup_at timestamp"
TRANSACTION_SCHEMA = ("transaction_id string, user_id bigint, product_id bigint, quantity int, amount double, "
                      "ts timestamp, ingested_at timestamp")


def export_csv_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers as gzip CSV with a header, read back with the declared schema."""
    shoppers = read_table(spark, data_dir, "shoppers", ["user_id", "handle", "age", "location_id", "signup_at"])
    path = work_path(spark, "shoppers-csv")
    (shoppers.write.mode("error").option("header", True).option("compression", "gzip")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').csv(path))
    return (spark.read.schema(SHOPPER_SCHEMA).option("header", True)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", True).option("escape", '"').csv(path))


EXPORT_CSV_GZIP_SQL = "SELECT user_id, handle, age, location_id, signup_at FROM shoppers"


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions as JSON lines (null fields omitted), read back with the declared schema."""
    tx = read_table(spark, data_dir, "transactions", TRANSACTION_COLUMNS)
    path = work_path(spark, "transactions-json")
    tx.write.mode("error").option("ignoreNullFields", True) \
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    return spark.read.schema(TRANSACTION_SCHEMA).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


EXPORT_JSON_LINES_SQL = "SELECT transaction_id, user_id, product_id, quantity, amount, ts, ingested_at FROM transactions"


def parse_json_typed(lines: DataFrame, line: str = "value") -> DataFrame:
    """Keep JSON lines that parse as objects with transaction_id, user_id and amount present and typed.

    ``from_json`` yields null for malformed text; the required-field filter
    drops those and records whose fields are missing or of the wrong type.
    """
    schema = "transaction_id string, user_id bigint, product_id bigint, quantity int, amount double"
    record = F.try_parse_json(F.col(line))
    is_text = F.schema_of_variant(F.try_variant_get(record, "$.transaction_id", "variant")) == "STRING"  # from_json reads numbers as text too
    parsed = lines.where(is_text).select(F.from_json(F.col(line), schema, {"mode": "PERMISSIVE"}).alias("r")).select("r.*")
    return parsed.where(F.col("transaction_id").isNotNull() & F.col("user_id").isNotNull()
                        & F.col("amount").isNotNull())


def export_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products as deflate (level 5) Avro with record name Product in namespace catalog.v1."""
    products = read_table(spark, data_dir, "products",
                          ["product_id", "title", "category", "brand", "list_price", "added_at"])
    path = work_path(spark, "products-avro")
    files.write_avro(products, path, "Product", "catalog.v1", "deflate", 5)
    return files.read_avro(spark, path)


EXPORT_AVRO_SQL = "SELECT product_id, title, category, brand, list_price, added_at FROM products"


def sequence_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopper (user_id, handle) pairs saved as SequenceFiles and loaded back."""
    shoppers = read_table(spark, data_dir, "shoppers", ["user_id", "handle"]).where(F.col("handle").isNotNull())
    path = work_path(spark, "handles-seq")
    formats.write_sequence_file(shoppers, "user_id", "handle", path)
    return formats.read_sequence_file(spark, path, "user_id bigint, handle string")


SEQUENCE_FILE_ROUNDTRIP_SQL = "SELECT user_id, handle FROM shoppers WHERE handle IS NOT NULL"


def key_value_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product id and title as tab-separated text, split back at the first tab."""
    products = read_table(spark, data_dir, "products", ["product_id", "title"])
    path = work_path(spark, "products-kv")
    formats.write_key_value_text(products, F.col("product_id"), F.col("title"), path)
    return formats.read_key_value_text(spark, path)


KEY_VALUE_TEXT_ROUNDTRIP_SQL = "SELECT CAST(product_id AS VARCHAR) AS key, coalesce(title, '') AS value FROM products"


def jdbc_roundtrip(spark: SparkSession, data_dir: str, lo: int = 1, hi: int = 9999999999) -> DataFrame:
    """Append shoppers to an embedded database table, then read them back with a range-partitioned scan."""
    shoppers = read_table(spark, data_dir, "shoppers", ["user_id", "handle", "age", "location_id", "signup_at"])
    url = f"jdbc:derby:memory:sparkworks_{uuid.uuid4().hex};create=true"
    table = "SHOPPERS"
    formats.write_jdbc(shoppers, url, table)
    back = formats.read_jdbc_range(spark, url, table, "user_id", lo, hi, 4)
    return back.select(*[F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c)
                         for c in ["user_id", "handle", "age", "location_id", "signup_at"]])


JDBC_ROUNDTRIP_SQL = "SELECT user_id, handle, age, location_id, signup_at FROM shoppers WHERE user_id BETWEEN 1 AND 9999999999"


def catalog_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the catalog table ``readings`` if absent, append the temperatures, query it by name.

    Each run gets its own database, located below the shared root, so that
    reruns in one session start from an empty table.
    """
    temps = read_table(spark, data_dir, "temperatures", ["year", "month", "day", "temperature", "station_id"])
    db = f"sparkworks_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{work_path(spark, 'catalog')}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.readings (year INT, month INT, day INT, temperature INT, "
              f"station_id STRING) USING parquet")
    temps.write.insertInto(f"{db}.readings")
    return spark.sql(f"SELECT year, month, count(*) AS readings, max(temperature) AS max_temperature "
                     f"FROM {db}.readings GROUP BY year, month")


CATALOG_TABLE_LOAD_SQL = """
SELECT year, month, count(*) AS readings, max(temperature) AS max_temperature FROM temperatures GROUP BY year, month
"""


def protobuf_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products encoded as protobuf Product messages in a binary column, written, read and decoded."""
    products = read_table(spark, data_dir, "products", ["product_id", "title", "category", "list_price"])
    encoded = products.select("product_id", formats.encode_product("product_id", "title", "category",
                                                                   "list_price").alias("message"))
    path = work_path(spark, "products-protobuf")
    encoded.write.mode("error").parquet(path)
    decoded = spark.read.parquet(path).select(formats.decode_product("message").alias("m"))
    return decoded.select("m.id", "m.title", "m.category", "m.price")


PROTOBUF_ENCODE_SQL = """
SELECT product_id AS id, coalesce(title, '') AS title, coalesce(category, '') AS category, list_price AS price FROM products
"""


def scan_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full scan of the shopper table: rows, rows with an age, mean age, first and last sign-up."""
    shoppers = read_table(spark, data_dir, "shoppers", ["age", "signup_at"])
    return shoppers.agg(F.count(F.lit(1)).alias("rows"), F.count("age").alias("with_age"),
                        F.avg("age").alias("mean_age"), F.min("signup_at").alias("min_signup"),
                        F.max("signup_at").alias("max_signup"))


SCAN_TABLE_STATS_SQL = """
SELECT count(*) AS rows, count(age) AS with_age, avg(age) AS mean_age, min(signup_at) AS min_signup,
       max(signup_at) AS max_signup FROM shoppers
"""


def sql_top_shoppers(spark: SparkSession, data_dir: str, location: str = "L042", n: int = 10) -> DataFrame:
    """SQL over a temporary view: the oldest shoppers of one location."""
    view = f"shoppers_{uuid.uuid4().hex[:8]}"
    read_table(spark, data_dir, "shoppers", ["user_id", "handle", "age", "location_id"]).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT user_id, handle, age FROM {view}
        WHERE upper(trim(location_id)) = '{location}' AND age IS NOT NULL
        ORDER BY age DESC, user_id ASC LIMIT {int(n)}""")


SQL_TOP_SHOPPERS_SQL = """
SELECT user_id, handle, age FROM shoppers WHERE upper(trim(location_id)) = 'L042' AND age IS NOT NULL
ORDER BY age DESC, user_id LIMIT 10
"""


def enrich_with_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopper's region from a location service, one client per partition."""
    from sparkworks.functions.udfs import LocationService, enrich_partitions
    shoppers = read_table(spark, data_dir, "shoppers", ["user_id", "location_id"])
    return enrich_partitions(shoppers, "location_id", "region", LocationService,
                             "user_id bigint, location_id string, region string")


ENRICH_WITH_CLIENT_SQL = """
SELECT user_id, location_id,
       CASE WHEN regexp_full_match(upper(trim(location_id)), 'L[0-9]+')
            THEN 'R' || CAST(CAST(substr(upper(trim(location_id)), 2) AS HUGEINT) % 7 AS VARCHAR) END AS region
FROM shoppers
"""


def title_slug_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL slugs of product titles through the SQL-registered user function ``slug``."""
    from sparkworks.functions.udfs import register_slug
    register_slug(spark)
    view = f"products_{uuid.uuid4().hex[:8]}"
    read_table(spark, data_dir, "products", ["product_id", "title"]).createOrReplaceTempView(view)
    return spark.sql(f"SELECT product_id, slug(title) AS slug FROM {view}")


TITLE_SLUG_UDF_SQL = """
SELECT product_id, trim(regexp_replace(lower(title), '[^a-z0-9]+', '-', 'g'), '-') AS slug FROM products
"""


def product_title_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """String semantics on titles: case, code-point length, prefix, label, digit test, price text."""
    products = read_table(spark, data_dir, "products", ["product_id", "title", "category", "brand", "list_price"])
    return products.select("product_id", *title_columns(F.col("title"), F.col("category"), F.col("brand"),
                                                        F.col("list_price")))


PRODUCT_TITLE_FUNCTIONS_SQL = """
SELECT product_id, lower(title) AS lower_title, upper(title) AS upper_title, CAST(length(title) AS INTEGER) AS n_chars,
       substr(title, 1, 10) AS prefix, trim(category) || ':' || brand AS label,
       regexp_matches(title, '[0-9]') AS has_digit, printf('%.2f', list_price) AS price_text
FROM products
"""


def edge_list_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The follow graph as a commented whitespace edge list, read back as edges and vertices."""
    follows = read_table(spark, data_dir, "follows", ["src_id", "dst_id"])
    path = work_path(spark, "edge-list")
    formats.write_edge_list(follows, "src_id", "dst_id", path)
    edges, vertices = formats.read_edge_list(spark, path)
    return (edges.select(F.lit("edge").alias("kind"), "src_id", "dst_id")
            .unionByName(vertices.select(F.lit("vertex").alias("kind"), F.col("id").alias("src_id"),
                                         F.lit(None).cast("bigint").alias("dst_id"))))


EDGE_LIST_ROUNDTRIP_SQL = """
SELECT 'edge' AS kind, src_id, dst_id FROM follows
UNION ALL
SELECT 'vertex', id, CAST(NULL AS BIGINT) FROM (SELECT src_id AS id FROM follows UNION SELECT dst_id FROM follows)
"""


def labeled_point_text(lines: DataFrame) -> DataFrame:
    """Parse 'y,x1 x2 ...' lines into label and feature array."""
    return formats.parse_labeled_points(lines)


def product_attribute_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product attributes as JSON objects (null fields omitted), parsed back as maps and queried."""
    from sparkworks.functions.scalar import json_map_columns
    products = read_table(spark, data_dir, "products", ["product_id", "category", "brand"])
    as_json = products.select("product_id", F.to_json(F.struct("category", "brand")).alias("doc"))
    return as_json.select("product_id", *json_map_columns(F.col("doc"), "brand")[1:])


PRODUCT_ATTRIBUTE_MAPS_SQL = """
SELECT product_id, brand IS NOT NULL AS has_key,
       list_sort(list_filter([['brand', brand], ['category', category]], lambda e: e[2] IS NOT NULL)) AS entries,
       CASE WHEN category IS NULL AND brand IS NULL THEN '{}'
            WHEN brand IS NULL THEN '{"category":' || to_json(category) || '}'
            WHEN category IS NULL THEN '{"brand":' || to_json(brand) || '}'
            ELSE '{"category":' || to_json(category) || ',"brand":' || to_json(brand) || '}' END AS json
FROM products
"""


def shoppers_delimited_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers as '|'-delimited text without quoting, parsed back positionally (fields trimmed, typed)."""
    shoppers = read_table(spark, data_dir, "shoppers", ["user_id", "handle", "age", "location_id"])
    path = work_path(spark, "shoppers-delimited")
    line = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in shoppers.columns])
    shoppers.select(line.alias("value")).write.mode("error").text(path)
    return formats.parse_delimited(spark.read.text(path), "\\|",
                                   "user_id bigint, handle string, age int, location_id string")


SHOPPERS_DELIMITED_ROUNDTRIP_SQL = """
SELECT user_id, nullif(trim(handle), '') AS handle, age, nullif(trim(location_id), '') AS location_id FROM shoppers
"""


def csv_without_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as CSV without a header, loaded with every column as text."""
    path = work_path(spark, "products-csv")
    files.write_csv(read_table(spark, data_dir, "products", ["product_id", "title", "category", "brand", "list_price", "added_at"]),
                    path, header=False)
    return files.read_csv_as_text(spark, path)


CSV_WITHOUT_SCHEMA_SQL = """
SELECT CAST(product_id AS VARCHAR) AS c0, nullif(title, '') AS c1, nullif(category, '') AS c2, nullif(brand, '') AS c3,
       CAST(list_price AS VARCHAR) AS c4, strftime(timezone('UTC', added_at), '%Y-%m-%dT%H:%M:%S.%fZ') AS c5
FROM products
"""


def json_lines_as_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail as gzip JSON lines, read as one key/value map per line by a reader that is told no field names."""
    path = work_path(spark, "emails-json")
    mail = read_table(spark, data_dir, "emails", ["msg_id", "sender", "subject", "body", "is_spam"])
    mail.write.mode("error").option("compression", "gzip").option("ignoreNullFields", True).json(path)
    maps = formats.read_json_map(spark, path)
    return maps.select(F.col("attributes")["msg_id"].cast("bigint").alias("msg_id"), F.col("attributes").alias("fields"))


JSON_LINES_AS_MAPS_SQL = """
SELECT msg_id, map_from_entries(list_filter([
  {'k': 'msg_id', 'v': CAST(msg_id AS VARCHAR)}, {'k': 'sender', 'v': sender}, {'k': 'subject', 'v': subject},
  {'k': 'body', 'v': body}, {'k': 'is_spam', 'v': CAST(is_spam AS VARCHAR)}], lambda e: e.v IS NOT NULL)) AS fields
FROM emails
"""

# The schema that mail statistics are exchanged under.
MAIL_AVRO_SCHEMA = {
    "type": "record", "name": "test_schema", "fields": [
        {"name": "string", "type": "string"},
        {"name": "simple_map", "type": {"type": "map", "values": "int"}},
        {"name": "union_int_long_null", "type": ["long", "null"]},
        {"name": "union_float_double", "type": "double"},
        {"name": "inner_record", "type": {"type": "record", "name": "inner_name", "fields": [{"name": "value_field", "type": "string"}]}},
        {"name": "array_of_boolean", "type": {"type": "array", "items": "boolean"}},
        {"name": "bytes", "type": "bytes"}]}


def avro_with_schema_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested records about each mail, written as Avro under a schema file and read back."""
    folder = work_path(spark, "mail-avro")
    spark.createDataFrame([(json.dumps(MAIL_AVRO_SCHEMA),)], "value string").coalesce(1).write.text(f"{folder}/schema")
    schema_file = spark.read.text(f"{folder}/schema").select("_metadata.file_path").first()[0]
    mail = read_table(spark, data_dir, "emails", ["msg_id", "received_at", "sender", "subject", "body", "is_spam"])
    lengths = F.map_filter(F.create_map(F.lit("subject"), F.char_length("subject"), F.lit("body"), F.char_length("body")),
                           lambda _, length: length.isNotNull())
    files.write_avro_as(mail.select(
        F.col("msg_id").cast("string").alias("string"), lengths.alias("simple_map"),
        F.col("is_spam").cast("bigint").alias("union_int_long_null"), F.col("received_at").cast("double").alias("union_float_double"),
        F.struct(F.col("sender").alias("value_field")).alias("inner_record"),
        F.array(F.col("subject").isNotNull(), F.col("is_spam").isNotNull()).alias("array_of_boolean"),
        F.encode("body", "UTF-8").alias("bytes")), f"{folder}/records", schema_file)
    return files.read_avro(spark, f"{folder}/records")


AVRO_WITH_SCHEMA_FILE_SQL = """
SELECT CAST(msg_id AS VARCHAR) AS string,
       map_from_entries(list_filter([{'k': 'subject', 'v': CAST(length(subject) AS INTEGER)},
                                     {'k': 'body', 'v': CAST(length(body) AS INTEGER)}], lambda e: e.v IS NOT NULL)) AS simple_map,
       CAST(is_spam AS BIGINT) AS union_int_long_null, epoch(received_at) AS union_float_double,
       row(sender) AS inner_record, [subject IS NOT NULL, is_spam IS NOT NULL] AS array_of_boolean, encode(body) AS bytes
FROM emails
"""

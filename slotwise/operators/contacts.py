"""Callback queue and customer contact jobs.

Lookups by phone aggregate customers to one row per phone first (partial
aggregation combines a shared phone map-side), so joins never multiply a
request, and the requests of a hot phone are joined slice by slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.text import unicode_trim
from slotwise.plans.components import connected_components
from slotwise.plans.ordering import join_per_key
from slotwise.session import work_dir
from slotwise.sources.tables import read_requests, scan_table


def call_queue(call_requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Each request whose customer exists, with the customer's phone and the request's name."""
    c = customers.select(F.col("id").alias("_cid"), "phone")
    return (call_requests.join(c, call_requests["customer_id"] == c["_cid"])
            .select("id", "phone", "name"))


def orphan_call_requests(call_requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Requests whose customer no longer exists (the queue hides them)."""
    c = customers.select(F.col("id").alias("_cid"))
    return (call_requests.join(c, call_requests["customer_id"] == c["_cid"], "left_anti")
            .select("id", "customer_id", "name"))


def first_customer_by_phone(customers: DataFrame) -> DataFrame:
    """(phone, customer_id) with the lowest id per exact phone."""
    return customers.groupBy("phone").agg(F.min("id").alias("customer_id"))


def resolve_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """The lowest-id customer with exactly the request's phone, or null."""
    asked = requests.select("request_id", "phone")
    return (join_per_key(asked, first_customer_by_phone(customers), ["phone"], ["request_id"])
            .select("request_id", "phone", "customer_id"))


def duplicate_customer_phones(customers: DataFrame) -> DataFrame:
    return (customers.groupBy("phone")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.lower("name")).alias("distinct_names"),
                 F.min("id").alias("min_id"), F.max("id").alias("max_id"))
            .where(F.col("rows") > 1))


def call_requests_by_customer(call_requests: DataFrame, customers: DataFrame) -> DataFrame:
    per = call_requests.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("name").alias("distinct_names"),
        F.min("id").alias("min_id"))
    c = customers.select(F.col("id").alias("customer_id"), "phone")
    return per.join(c, "customer_id", "left").select(
        "customer_id", "phone", "requests", "distinct_names", "min_id")


def frequent_callback_phones(posts: DataFrame, share: float = 0.005) -> DataFrame:
    """Phones holding at least ``share`` of all callback posts, with exact counts.

    One pass: posts are counted per phone with map-side combining, and the
    total is a scalar subquery over the same aggregate, so the threshold
    needs no extra scan of the posts.
    """
    counts = posts.where(F.col("phone").isNotNull()).groupBy("phone").agg(
        F.count(F.lit(1)).alias("posts_approx"))
    total = counts.select(F.sum("posts_approx")).scalar()
    return counts.where(F.col("posts_approx") >= total * F.lit(share))


def identity_links(customers: DataFrame) -> DataFrame:
    """(id, key) memberships: digits of the phone and the normalised e-mail."""
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    mail = F.lower(unicode_trim(F.col("email")))
    by_phone = customers.select("id", F.concat(F.lit("p:"), digits).alias("key")).where(
        digits.isNotNull() & (digits != ""))
    by_mail = customers.select("id", F.concat(F.lit("e:"), mail).alias("key")).where(
        mail.isNotNull() & (mail != ""))
    return by_phone.unionByName(by_mail)


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Connected components of customers linked by shared phone digits or e-mail.

    Every row links to the smallest id that shares a key with it, never to
    all of them, so a key with many rows adds one link per row.
    """
    work_dir(customers.sparkSession)
    keys = identity_links(customers).checkpoint()
    first = keys.groupBy("key").agg(F.min("id").alias("first")).checkpoint()
    groups = connected_components(keys.join(first, "key"), "id", "first")
    labels = (customers.select("id").join(groups, F.col("id") == F.col("node"), "left")
              .select("id", F.coalesce("component", "id").alias("group_id")).checkpoint())
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("id", "group_id", "group_size")


def callback_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_requests(spark, tables_dir, "form_posts").where(F.col("form") == "callback")


# Jobs over a folder of tables.

def call_queue_job(spark, tables_dir):
    return call_queue(scan_table(spark, tables_dir, "call_requests"),
                      scan_table(spark, tables_dir, "customers"))


def orphan_call_requests_job(spark, tables_dir):
    return orphan_call_requests(scan_table(spark, tables_dir, "call_requests"),
                                scan_table(spark, tables_dir, "customers"))


def resolve_customers_job(spark, tables_dir):
    return resolve_customers(callback_posts(spark, tables_dir),
                             scan_table(spark, tables_dir, "customers"))


def duplicate_customer_phones_job(spark, tables_dir):
    return duplicate_customer_phones(scan_table(spark, tables_dir, "customers"))


def call_requests_by_customer_job(spark, tables_dir):
    return call_requests_by_customer(scan_table(spark, tables_dir, "call_requests"),
                                     scan_table(spark, tables_dir, "customers"))


def frequent_callback_phones_job(spark, tables_dir):
    return frequent_callback_phones(callback_posts(spark, tables_dir))


def customer_identity_groups_job(spark, tables_dir):
    return customer_identity_groups(scan_table(spark, tables_dir, "customers"))


# SQL statements of the same results, used to test the jobs.

CALL_QUEUE_SQL = """
SELECT r.id, c.phone, r.name FROM call_requests r JOIN customers c ON r.customer_id = c.id"""

ORPHAN_CALL_REQUESTS_SQL = """
SELECT r.id, r.customer_id, r.name FROM call_requests r
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = r.customer_id)"""

RESOLVE_CUSTOMERS_SQL = """
WITH p AS (SELECT DISTINCT request_id, phone FROM form_posts WHERE form = 'callback'),
     c AS (SELECT phone, min(id) AS customer_id FROM customers GROUP BY phone)
SELECT p.request_id, p.phone, c.customer_id FROM p LEFT JOIN c ON p.phone = c.phone"""

DUPLICATE_CUSTOMER_PHONES_SQL = """
SELECT phone, count(*) AS rows, count(DISTINCT lower(name)) AS distinct_names,
       min(id) AS min_id, max(id) AS max_id
FROM customers GROUP BY phone HAVING count(*) > 1"""

CALL_REQUESTS_BY_CUSTOMER_SQL = """
SELECT r.customer_id, c.phone, r.requests, r.distinct_names, r.min_id
FROM (SELECT customer_id, count(*) AS requests, count(DISTINCT name) AS distinct_names,
             min(id) AS min_id FROM call_requests GROUP BY customer_id) r
LEFT JOIN customers c ON c.id = r.customer_id"""

FREQUENT_CALLBACK_PHONES_SQL = """
WITH p AS (SELECT DISTINCT request_id, phone FROM form_posts
           WHERE form = 'callback' AND phone IS NOT NULL),
     c AS (SELECT phone, count(*) AS posts_approx FROM p GROUP BY phone)
SELECT phone, posts_approx FROM c WHERE posts_approx >= 0.005 * (SELECT count(*) FROM p)"""

_WS_SQL = r"[\t\n\x{000B}\f\r \p{Z}\x{0085}\x{FEFF}]"
_MAIL_KEY_SQL = f"lower(regexp_replace(email, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'))"

CUSTOMER_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE
links AS (
  SELECT id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') AS key FROM customers
  WHERE regexp_replace(phone, '[^0-9]', '', 'g') <> ''
  UNION ALL
  SELECT id, 'e:' || {_MAIL_KEY_SQL} FROM customers
  WHERE email IS NOT NULL AND {_MAIL_KEY_SQL} <> ''),
edges AS (SELECT a.id AS src, b.id AS dst FROM links a JOIN links b ON a.key = b.key),
reach(src, dst) AS (
  SELECT id, id FROM customers
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
g AS (SELECT src AS id, min(dst) AS group_id FROM reach GROUP BY src)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g"""


def repeated_chat_questions(chat_queries: DataFrame) -> DataFrame:
    """Questions stored more than once after white-space normalisation.

    The id and e-mail lists hold a repeated question's whole group by
    definition; the grouping itself is an ordinary aggregate.
    """
    from slotwise.functions.text import collapse_white_space
    return (chat_queries.groupBy(collapse_white_space(F.col("question")).alias("question"))
            .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("id")).alias("ids"),
                 F.sort_array(F.collect_set("email")).alias("emails"))
            .where(F.col("copies") >= 2))


def repeated_chat_questions_job(spark, tables_dir):
    return repeated_chat_questions(scan_table(spark, tables_dir, "chat_queries"))


_INNER = "[\\t\\n\\x{000B}\\f\\r\\x{001C}-\\x{001F} \\p{Z}\\x{0085}]"

REPEATED_CHAT_QUESTIONS_SQL = f"""
SELECT q AS question, count(*) AS copies, list_sort(list(id)) AS ids,
       list_sort(list(DISTINCT email) FILTER (WHERE email IS NOT NULL)) AS emails
FROM (SELECT *, regexp_replace(regexp_replace(question, '^{_INNER}+|{_INNER}+$', '', 'g'),
                               '{_INNER}+', ' ', 'g') AS q FROM chat_queries)
GROUP BY q HAVING count(*) >= 2"""

"""Constraint checks and data-quality audits of the payment tables.

Every check returns its violations; an empty result means the constraint
holds.  Link checks reduce the payments to their distinct keys before they
meet the parent table (see ``paytables.operators.integrity``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytables.contracts import CARD_COLUMNS, CARD_WIDTHS, PAYMENT_COLUMNS, UPGRADED_CARD_WIDTHS
from paytables.functions import WHITE_SPACE, cvv_to_int, parse_mdy, user_id_to_int
from paytables.operators import integrity, migrate
from paytables.operators.changes import repeated_keys
from paytables.plans.analytics import PARSED_CARD_SQL
from paytables.sources import read_tables


def converted_user_ids(card_user: DataFrame) -> DataFrame:
    """The user ids that convert to a 32-bit int, as bigint column ``id``."""
    return card_user.select(user_id_to_int(F.col("id")).cast("bigint").alias("id")).where(
        F.col("id").isNotNull()
    )


def card_fk_violations(payment: DataFrame, credit_card: DataFrame) -> DataFrame:
    return integrity.foreign_key_violations(payment, "credit_card_id", credit_card, "id")


def company_fk_violations(payment: DataFrame, company: DataFrame) -> DataFrame:
    return integrity.foreign_key_violations(payment, "company_id", company, "id")


def user_fk_violations(payment: DataFrame, card_user: DataFrame) -> DataFrame:
    return integrity.foreign_key_violations(payment, "user_id", converted_user_ids(card_user), "id")


def payment_duplicate_keys(payment: DataFrame) -> DataFrame:
    """Ids held by two or more rows, with their row and distinct-row counts.

    A NULL id breaks the key as well, so it is listed even if it occurs once.
    Whole rows are compared (NULLs equal) only for the ids listed.
    """
    broken = integrity.primary_key_violations(payment, "id").select(F.col("id").alias("broken_id"))
    rows = payment.join(broken, payment["id"].eqNullSafe(broken["broken_id"]), "left_semi")
    distinct_rows = rows.groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return distinct_rows.groupBy("id").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )


# Columns each table declares as required.
REQUIRED_COLUMNS = {
    "credit_card": tuple(CARD_COLUMNS),
    "company": ("id",),
    "card_user": ("id",),
    "payment": ("id",),
}


def required_null_counts(
    credit_card: DataFrame, company: DataFrame, card_user: DataFrame, payment: DataFrame
) -> DataFrame:
    """NULL count of every required column, one scan per table."""
    tables = {"credit_card": credit_card, "company": company, "card_user": card_user, "payment": payment}
    parts = [
        integrity.null_counts(tables[name], name, cols) for name, cols in REQUIRED_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def card_width_violations(credit_card: DataFrame) -> DataFrame:
    return integrity.width_violations(credit_card, "id", CARD_WIDTHS)


def card_upgrade_steps() -> list[migrate.Step]:
    """The card table upgrade: wider IBAN, four-character PIN, integer CVV,
    ISO expiry text, an empty date column, no PAN."""
    return [
        migrate.resize("iban", UPGRADED_CARD_WIDTHS["iban"]),
        migrate.drop("pan"),
        migrate.resize("pin", UPGRADED_CARD_WIDTHS["pin"]),
        migrate.retype("cvv", cvv_to_int),
        migrate.retype("expiring_date", lambda c: F.date_format(parse_mdy(c), "yyyy-MM-dd")),
        migrate.add("fecha_actual", "date"),
    ]


def card_retype_violations(credit_card: DataFrame) -> DataFrame:
    """Stored card values that block the upgrade: id, column_name, value."""
    return migrate.migration_violations(credit_card, "id", card_upgrade_steps(), "credit_card")


def user_id_retype_violations(card_user: DataFrame) -> DataFrame:
    """Users whose text id does not convert to a 32-bit int."""
    return card_user.where(user_id_to_int(F.col("id")).isNull())


def user_id_collisions(card_user: DataFrame) -> DataFrame:
    """Converted user ids held by two or more users (such as '7' and '007')."""
    return integrity.duplicate_keys(converted_user_ids(card_user), "id")


def user_orphans(payment: DataFrame, card_user: DataFrame) -> DataFrame:
    """Distinct payment user ids with no user; NULL is listed once."""
    return integrity.find_orphans(payment, "user_id", converted_user_ids(card_user), "id").select(
        F.col("key").alias("user_id")
    )


def coordinate_range_audit(payment: DataFrame) -> DataFrame:
    """Payments with latitude outside [-90, 90] or longitude outside [-180, 180].

    NaN is outside; NULL is not flagged.
    """
    def outside(c: str, bound: float) -> F.Column:
        col = F.col(c)
        return col.isNotNull() & (F.isnan(col) | (col < -bound) | (col > bound))

    return payment.where(outside("lat", 90.0) | outside("longitude", 180.0)).select(
        "id", "lat", "longitude"
    )


# The phone formats that contact data may have; the whole text must match.
PHONE_FORMATS = (
    r"0[0-9] [0-9]{3} [0-9]{3} [0-9]{2}",
    r"\+[0-9]{2} [0-9]{8}",
    r"0[0-9]{2}-[0-9]{3}-[0-9]{4}",
)


def company_phone_formats(company: DataFrame, company_batch: DataFrame) -> DataFrame:
    """Companies, loaded or waiting, whose phone is in no accepted format.

    Surrounding space, other dashes or digits and line ends count as errors;
    a NULL phone is no wrong one.
    """
    columns = ("id", "company_name", "phone", "country")
    accepted = F.col("phone").rlike(rf"\A(?:{'|'.join(PHONE_FORMATS)})\z")
    rows = company.select(*columns).unionByName(company_batch.select(*columns))
    return rows.where(F.col("phone").isNotNull() & ~accepted)


def _holders(df: DataFrame, value: str, key: str, count_name: str, ids_name: str) -> DataFrame:
    """Values held by two or more rows, with the sorted keys holding them.

    Groups are small by nature (namesakes, shared IBANs); the key list of a
    value is the output itself.
    """
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias(count_name), F.sort_array(F.collect_list(key)).alias(ids_name))
        .where(F.col(count_name) > 1)
    )


def shared_iban_cards(credit_card: DataFrame) -> DataFrame:
    return _holders(credit_card, "iban", "id", "card_count", "card_ids")


def namesake_companies(company: DataFrame) -> DataFrame:
    return _holders(company, "company_name", "id", "company_count", "company_ids")


def country_name_variants(company: DataFrame) -> DataFrame:
    """Countries stored in several spellings that differ in case or outer space.

    The distinct spellings are few; they are collected per normalised name
    after the companies have been counted per spelling.
    """
    normalized = F.lower(F.trim(F.col("country"), F.lit(WHITE_SPACE)))
    spellings = (
        company.where(F.col("country").isNotNull())
        .groupBy(normalized.alias("normalized_country"), "country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    groups = spellings.groupBy("normalized_country").agg(
        F.sort_array(F.collect_list("country")).alias("variants"),
        F.sum("n").alias("company_count"),
    )
    return groups.where(F.size("variants") > 1)


def users_without_payments(card_user: DataFrame, payment: DataFrame) -> DataFrame:
    """Users whose id does not convert or matches no payment user id."""
    used = payment.select(F.col("user_id").alias("__uid")).where(F.col("__uid").isNotNull()).distinct()
    keyed = card_user.withColumn("__uid", user_id_to_int(F.col("id")).cast("bigint"))
    return keyed.join(used, "__uid", "left_anti").select(*card_user.columns)


def cards_without_payments(credit_card: DataFrame, payment: DataFrame) -> DataFrame:
    used = payment.select(F.col("credit_card_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return credit_card.join(used, "id", "left_anti")


def shared_user_emails(card_user: DataFrame) -> DataFrame:
    """Users whose email another user also has, once case and outer space are ignored.

    One row per email and user, so that a placeholder address held by very
    many users fills no single row.

    The user load accepts them, but a mailing keyed by address would merge
    those users.
    """
    normalized = F.lower(F.trim(F.col("email"), F.lit(WHITE_SPACE)))
    keyed = card_user.where(F.col("email").isNotNull()).select(
        normalized.alias("normalized_email"), F.col("id").alias("user_id")
    )
    shared = repeated_keys(keyed, "normalized_email")
    return keyed.join(shared, "normalized_email", "left_semi")


def unmatched_cancel_requests(payment: DataFrame, payment_cancel: DataFrame) -> DataFrame:
    """Deletion requests whose non-NULL id names no payment, repeats kept.

    The request ids are few: the payments are reduced to the requested ids
    they hold (a semi join against the small request set) before the
    requests are compared with them.
    """
    requested = payment_cancel.where(F.col("transaction_id").isNotNull())
    ids = requested.select(F.col("transaction_id").alias("id")).distinct()
    found = payment.select("id").join(ids, "id", "left_semi").distinct()
    return requested.join(
        found.select(F.col("id").alias("transaction_id")), "transaction_id", "left_anti"
    )


def unknown_card_corrections(credit_card: DataFrame, card_fix: DataFrame) -> DataFrame:
    """IBAN corrections whose card id names no card, repeats kept."""
    missing = integrity.orphan_keys(card_fix, "card_id", credit_card, "id")
    return card_fix.join(missing.select(F.col("key").alias("card_id")), "card_id", "left_semi")


# ---- runners: (spark, root) -> DataFrame -------------------------------------


def run_card_fk_violations(spark: SparkSession, root: str) -> DataFrame:
    return card_fk_violations(*read_tables(spark, root, "payment", "credit_card"))


def run_user_fk_violations(spark: SparkSession, root: str) -> DataFrame:
    return user_fk_violations(*read_tables(spark, root, "payment", "card_user"))


def run_company_fk_violations(spark: SparkSession, root: str) -> DataFrame:
    return company_fk_violations(*read_tables(spark, root, "payment", "company"))


def run_payment_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return payment_duplicate_keys(*read_tables(spark, root, "payment"))


def run_required_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return required_null_counts(
        *read_tables(spark, root, "credit_card", "company", "card_user", "payment")
    )


def run_card_width_violations(spark: SparkSession, root: str) -> DataFrame:
    return card_width_violations(*read_tables(spark, root, "credit_card"))


def run_card_retype_violations(spark: SparkSession, root: str) -> DataFrame:
    return card_retype_violations(*read_tables(spark, root, "credit_card"))


def run_user_id_retype_violations(spark: SparkSession, root: str) -> DataFrame:
    return user_id_retype_violations(*read_tables(spark, root, "card_user"))


def run_user_orphans(spark: SparkSession, root: str) -> DataFrame:
    return user_orphans(*read_tables(spark, root, "payment", "card_user"))


def run_coordinate_range_audit(spark: SparkSession, root: str) -> DataFrame:
    return coordinate_range_audit(*read_tables(spark, root, "payment"))


def run_shared_iban_cards(spark: SparkSession, root: str) -> DataFrame:
    return shared_iban_cards(*read_tables(spark, root, "credit_card"))


def run_namesake_companies(spark: SparkSession, root: str) -> DataFrame:
    return namesake_companies(*read_tables(spark, root, "company"))


def run_country_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return country_name_variants(*read_tables(spark, root, "company"))


def run_users_without_payments(spark: SparkSession, root: str) -> DataFrame:
    return users_without_payments(*read_tables(spark, root, "card_user", "payment"))


def run_cards_without_payments(spark: SparkSession, root: str) -> DataFrame:
    return cards_without_payments(*read_tables(spark, root, "credit_card", "payment"))


def run_company_phone_formats(spark: SparkSession, root: str) -> DataFrame:
    return company_phone_formats(*read_tables(spark, root, "company", "company_batch"))


def run_shared_user_emails(spark: SparkSession, root: str) -> DataFrame:
    return shared_user_emails(*read_tables(spark, root, "card_user"))


def run_unmatched_cancel_requests(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_cancel_requests(*read_tables(spark, root, "payment", "payment_cancel"))


def run_unknown_card_corrections(spark: SparkSession, root: str) -> DataFrame:
    return unknown_card_corrections(*read_tables(spark, root, "credit_card", "card_fix"))


# ---- SQL stating each result (DuckDB, tables registered as views by name) -------------

# A user id converts when it is ASCII digits that fit a 32-bit int.
CONVERTED_USERS_SQL = """
SELECT TRY_CAST(id AS BIGINT) AS uid, * FROM card_user
WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) <= 2147483647
"""

CARD_FK_VIOLATIONS_SQL = """
SELECT p.* FROM payment p
WHERE p.credit_card_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM credit_card c WHERE c.id = p.credit_card_id)
"""

COMPANY_FK_VIOLATIONS_SQL = """
SELECT p.* FROM payment p
WHERE p.company_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM company c WHERE c.id = p.company_id)
"""

USER_FK_VIOLATIONS_SQL = f"""
WITH u AS ({CONVERTED_USERS_SQL})
SELECT p.* FROM payment p
WHERE p.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM u WHERE u.uid = p.user_id)
"""

PAYMENT_DUPLICATE_KEYS_SQL = """
WITH d AS (SELECT id, count(*) AS n FROM payment
           GROUP BY id, credit_card_id, company_id, user_id, lat, longitude,
                    timestamp, amount, declined)
SELECT id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM d GROUP BY id HAVING sum(n) > 1 OR id IS NULL
"""

REQUIRED_NULL_COUNTS_SQL = """
SELECT 'credit_card' AS table_name, c AS column_name, n AS null_count FROM (
  SELECT unnest(['id','iban','pan','pin','cvv','expiring_date']) AS c,
         unnest([count(*) - count(id), count(*) - count(iban), count(*) - count(pan),
                 count(*) - count(pin), count(*) - count(cvv),
                 count(*) - count(expiring_date)]) AS n FROM credit_card)
UNION ALL SELECT 'company', 'id', count(*) - count(id) FROM company
UNION ALL SELECT 'card_user', 'id', count(*) - count(id) FROM card_user
UNION ALL SELECT 'payment', 'id', count(*) - count(id) FROM payment
"""

CARD_WIDTH_VIOLATIONS_SQL = """
SELECT id, column_name, value_length, width FROM (
  SELECT id, unnest(['id','iban','pan','pin','cvv','expiring_date']) AS column_name,
         unnest([length(id), length(iban), length(pan), length(pin), length(cvv),
                 length(expiring_date)]) AS value_length,
         unnest([20, 40, 20, 5, 5, 10]) AS width FROM credit_card)
WHERE value_length > width
"""

CARD_RETYPE_VIOLATIONS_SQL = f"""
WITH k AS ({PARSED_CARD_SQL})
SELECT id, 'iban' AS column_name, iban AS value FROM credit_card WHERE length(iban) > 50
UNION ALL SELECT id, 'pin', pin FROM credit_card WHERE length(pin) > 4
UNION ALL SELECT id, 'cvv', cvv FROM credit_card WHERE NOT regexp_full_match(cvv, '[0-9]{{1,9}}')
UNION ALL SELECT c.id, 'expiring_date', c.expiring_date FROM credit_card c JOIN k ON c.id = k.id
  WHERE c.expiring_date IS NOT NULL AND k.expiry IS NULL
"""

USER_ID_RETYPE_VIOLATIONS_SQL = f"""
SELECT * FROM card_user WHERE id NOT IN (SELECT id FROM ({CONVERTED_USERS_SQL}))
"""

USER_ORPHANS_SQL = f"""
WITH u AS ({CONVERTED_USERS_SQL})
SELECT DISTINCT p.user_id FROM payment p
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.uid = p.user_id)
"""

COORDINATE_RANGE_AUDIT_SQL = """
SELECT id, lat, longitude FROM payment
WHERE isnan(lat) OR lat < -90 OR lat > 90
   OR isnan(longitude) OR longitude < -180 OR longitude > 180
"""

SHARED_IBAN_CARDS_SQL = """
SELECT iban, count(*) AS card_count, list_sort(list(id)) AS card_ids
FROM credit_card WHERE iban IS NOT NULL GROUP BY iban HAVING count(*) > 1
"""

NAMESAKE_COMPANIES_SQL = """
SELECT company_name, count(*) AS company_count, list_sort(list(id)) AS company_ids
FROM company WHERE company_name IS NOT NULL GROUP BY company_name HAVING count(*) > 1
"""

USERS_WITHOUT_PAYMENTS_SQL = f"""
SELECT u.id, u.name, u.surname, u.email FROM card_user u
WHERE u.id NOT IN (SELECT id FROM ({CONVERTED_USERS_SQL}) c
                   WHERE c.uid IN (SELECT user_id FROM payment WHERE user_id IS NOT NULL))
"""

CARDS_WITHOUT_PAYMENTS_SQL = """
SELECT c.* FROM credit_card c
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.credit_card_id = c.id)
"""

COUNTRY_NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT lower(trim(country, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))
           AS normalized_country, country
  FROM company WHERE country IS NOT NULL)
SELECT normalized_country, list_sort(list(DISTINCT country)) AS variants,
       count(*) AS company_count
FROM s GROUP BY normalized_country HAVING count(DISTINCT country) > 1
"""

SHARED_USER_EMAILS_SQL = """
SELECT lower(trim(email, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))
         AS normalized_email,
       id AS user_id
FROM card_user WHERE email IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY normalized_email) > 1
"""

UNMATCHED_CANCEL_REQUESTS_SQL = """
SELECT * FROM payment_cancel r
WHERE r.transaction_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.id = r.transaction_id)
"""

UNKNOWN_CARD_CORRECTIONS_SQL = """
SELECT * FROM card_fix f
WHERE f.card_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM credit_card c WHERE c.id = f.card_id)
"""

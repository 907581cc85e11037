"""Road-accident frequency analyses over ``accident_persons``.

One row is one person involved, so every ranking counts rows, repeated rows
included; a NULL key forms its own group and sorts last.  Street names are
exact text: case, accents and trailing spaces make separate streets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from urbanpulse.functions.text import fold_spacing_and_case
from urbanpulse.operators.aggregates import approx_unique, count_by
from urbanpulse.operators.ordering import by_measure_order, sort_by_measure, top_n

# Report name and the key it ranks, in the order the full report lists them.
REPORT_KEYS = [
    ("weather", "weather"),
    ("month", "month"),
    ("age_range", "age_range"),
    ("district", "district"),
    ("street", "street"),
]


def _ranking(accidents: DataFrame, key) -> DataFrame:
    name = key if isinstance(key, str) else "month"
    return sort_by_measure(count_by(accidents, key), "n", [name])


def _ranking_sql(key: str, expr: str | None = None) -> str:
    e = expr or key
    return (f"SELECT {e} AS {key}, count(*) AS n FROM accident_persons GROUP BY {e} "
            f"ORDER BY n DESC, {key} ASC NULLS LAST")


def accident_streets(accidents: DataFrame) -> DataFrame:
    """Distinct ``street`` values, unordered."""
    return accidents.select("street").distinct()


ACCIDENT_STREETS_SQL = "SELECT DISTINCT street FROM accident_persons"


def accidents_by_weather(accidents: DataFrame) -> DataFrame:
    """``weather, n``; the empty text is its own value."""
    return _ranking(accidents, "weather")


ACCIDENTS_BY_WEATHER_SQL = _ranking_sql("weather")


def accidents_by_month(accidents: DataFrame) -> DataFrame:
    """``month, n`` with years pooled; a NULL date gives month NULL."""
    return _ranking(accidents, F.month("accident_date").alias("month"))


ACCIDENTS_BY_MONTH_SQL = _ranking_sql("month", "CAST(month(accident_date) AS INTEGER)")


def accidents_by_age_range(accidents: DataFrame) -> DataFrame:
    """``age_range, n``."""
    return _ranking(accidents, "age_range")


ACCIDENTS_BY_AGE_RANGE_SQL = _ranking_sql("age_range")


def accidents_by_district(accidents: DataFrame) -> DataFrame:
    """``district, n``."""
    return _ranking(accidents, "district")


ACCIDENTS_BY_DISTRICT_SQL = _ranking_sql("district")


def accidents_by_street(accidents: DataFrame) -> DataFrame:
    """``street, n``."""
    return _ranking(accidents, "street")


ACCIDENTS_BY_STREET_SQL = _ranking_sql("street")


def accidents_by_district_month(accidents: DataFrame) -> DataFrame:
    """``district, month, n`` with years pooled."""
    return count_by(accidents, "district", F.month("accident_date").alias("month"))


ACCIDENTS_BY_DISTRICT_MONTH_SQL = """
SELECT district, CAST(month(accident_date) AS INTEGER) AS month, count(*) AS n
FROM accident_persons GROUP BY district, month(accident_date)"""


def accident_cases_by_district(accidents: DataFrame) -> DataFrame:
    """``district, n_cases, n_persons``: distinct cases versus persons per district.

    Counted in two aggregates, (district, case) then district, so neither a
    distinct-count expansion nor a per-district set is needed.
    """
    per_case = count_by(accidents, "district", "case_id", name="_persons")
    return per_case.groupBy("district").agg(
        F.count("case_id").alias("n_cases"),
        F.sum("_persons").cast("bigint").alias("n_persons"))


ACCIDENT_CASES_BY_DISTRICT_SQL = """
SELECT district, count(DISTINCT case_id) AS n_cases, count(*) AS n_persons
FROM accident_persons GROUP BY district"""


def accident_street_variants(accidents: DataFrame) -> DataFrame:
    """Street names that differ only in case or spacing, with their variants and rows."""
    per_street = count_by(accidents, "street", name="_rows")
    folded = per_street.withColumn("folded", fold_spacing_and_case("street"))
    return (folded.groupBy("folded")
            .agg(F.sort_array(F.collect_list("street")).alias("variants"),
                 F.count(F.lit(1)).cast("int").alias("n_variants"),
                 F.sum("_rows").cast("bigint").alias("n"))
            .where(F.col("n_variants") > 1))


ACCIDENT_STREET_VARIANTS_SQL = r"""
WITH f AS (SELECT street,
                  lower(regexp_replace(regexp_replace(street, '^\s+|\s+$', '', 'g'),
                                       '\s+', ' ', 'g')) AS folded
           FROM accident_persons)
SELECT folded, list_sort(list(DISTINCT street)) AS variants,
       CAST(count(DISTINCT street) AS INTEGER) AS n_variants, count(*) AS n
FROM f GROUP BY folded HAVING count(DISTINCT street) > 1"""


def accident_streets_folded(accidents: DataFrame) -> DataFrame:
    """``street, n, n_variants, variants``: streets ranked after folding their spellings.

    Case, spacing and a leading ``CALL.`` for ``CALLE`` make no other street; accents and other
    abbreviations do.  ``variants`` holds the spellings found, of which a street has few.
    """
    folded = F.regexp_replace(fold_spacing_and_case("street"), r"^call\.( |\z)", "calle$1")
    streets = count_by(accidents, "street").groupBy(folded.alias("folded")).agg(
        F.sum("n").alias("n"), F.count("street").cast("int").alias("n_variants"),
        F.sort_array(F.collect_list("street")).alias("variants"))
    return sort_by_measure(streets.withColumnRenamed("folded", "street"), "n", ["street"])


ACCIDENT_STREETS_FOLDED_SQL = r"""
WITH f AS (SELECT street AS spelling,
                  regexp_replace(lower(regexp_replace(regexp_replace(street, '^\s+|\s+$', '', 'g'),
                                                      '\s+', ' ', 'g')), '^call\.( |$)', 'calle\1') AS street
           FROM accident_persons)
SELECT street, count(*) AS n, CAST(count(DISTINCT spelling) AS INTEGER) AS n_variants,
       list_sort(list(DISTINCT spelling)) AS variants
FROM f GROUP BY street ORDER BY n DESC, street"""


def accident_vehicle_conflicts(accidents: DataFrame) -> DataFrame:
    """``vehicle_a, vehicle_b, n_cases, n_cases_a, n_cases_b``: vehicle types that meet in accidents.

    Counts cases that involve both types, and either at all; several persons in a vehicle and repeated
    rows add nothing.  Rows without a case or a vehicle type are left out.

    A case holds each type once, so its pairs are bounded by the number of types.  Each type is also
    paired with itself, which counts its cases in the same pass.
    """
    cases = (accidents.where("case_id is not null and vehicle_type is not null")
             .groupBy("case_id").agg(F.collect_set("vehicle_type").alias("types")))
    pairs = F.flatten(F.transform("types", lambda a: F.transform(
        F.filter("types", lambda b: a <= b), lambda b: F.struct(a.alias("vehicle_a"), b.alias("vehicle_b")))))
    counted = count_by(cases.select(F.inline(pairs)), "vehicle_a", "vehicle_b", name="n_cases")
    own = F.when(F.col("vehicle_a") == F.col("vehicle_b"), F.col("n_cases"))
    both = counted.select("*", *[F.max(own).over(Window.partitionBy(f"vehicle_{x}")).alias(f"n_cases_{x}") for x in "ab"])
    return sort_by_measure(both.where("vehicle_a < vehicle_b"), "n_cases", ["vehicle_a", "vehicle_b"])


ACCIDENT_VEHICLE_CONFLICTS_SQL = """
WITH c AS (SELECT DISTINCT case_id, vehicle_type AS v FROM accident_persons
           WHERE case_id IS NOT NULL AND vehicle_type IS NOT NULL),
t AS (SELECT v, count(*) AS n FROM c GROUP BY v),
p AS (SELECT a.v AS va, b.v AS vb, count(*) AS n FROM c a JOIN c b ON a.case_id = b.case_id AND a.v < b.v
      GROUP BY a.v, b.v)
SELECT va AS vehicle_a, vb AS vehicle_b, p.n AS n_cases, a.n AS n_cases_a, b.n AS n_cases_b
FROM p JOIN t a ON a.v = va JOIN t b ON b.v = vb ORDER BY n_cases DESC, vehicle_a, vehicle_b"""


def accident_top_streets(accidents: DataFrame, n_top: int = 20) -> DataFrame:
    """``rank, street, n``: the ``n_top`` streets with the most rows."""
    ranked = top_n(count_by(accidents, "street"), by_measure_order("n", ["street"]), n_top)
    return ranked.select(F.col("rank").cast("int"), "street", "n")


ACCIDENT_TOP_STREETS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, street) AS INTEGER) AS rank, street, n
  FROM (SELECT street, count(*) AS n FROM accident_persons GROUP BY street))
WHERE rank <= 20 ORDER BY rank"""


def accident_street_count_approx(accidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``n_streets`` estimated with a fixed-size sketch."""
    return approx_unique(accidents, "street", "n_streets", rsd)


def accident_report(accidents: DataFrame) -> DataFrame:
    """``report, value, n``: the five rankings in one long table from one pass.

    Each input row is expanded into one (report, key) pair per ranking and
    counted in a single aggregate, so the input is read once and shuffled
    once.  Month numbers are written without padding; NULL keys stay NULL.
    The ``street`` rows are also the street list.
    """
    pairs = F.array(*[
        F.struct(F.lit(report).alias("report"),
                 (F.month("accident_date") if key == "month" else F.col(key))
                 .cast("string").alias("value"))
        for report, key in REPORT_KEYS])
    exploded = accidents.select(F.inline(pairs))
    return count_by(exploded, "report", "value")


ACCIDENT_REPORT_SQL = """
SELECT 'weather' AS report, weather AS value, count(*) AS n FROM accident_persons GROUP BY 2
UNION ALL
SELECT 'month', CAST(month(accident_date) AS VARCHAR), count(*) FROM accident_persons GROUP BY 2
UNION ALL
SELECT 'age_range', age_range, count(*) FROM accident_persons GROUP BY 2
UNION ALL
SELECT 'district', district, count(*) FROM accident_persons GROUP BY 2
UNION ALL
SELECT 'street', street, count(*) FROM accident_persons GROUP BY 2"""


def report_ranking(report: DataFrame, name: str) -> DataFrame:
    """One ranking of the long report, ordered by count then key (NULL last)."""
    key = "month" if name == "month" else name
    rows = report.where(F.col("report") == name)
    value = F.col("value").cast("int") if name == "month" else F.col("value")
    return (rows.select(value.alias(key), "n")
            .orderBy(*by_measure_order("n", [key])))


def accidents_by_vehicle_severity(accidents: DataFrame) -> DataFrame:
    """``vehicle_type, injury_severity, n``: person rows per vehicle and severity code."""
    return count_by(accidents, "vehicle_type", "injury_severity")


ACCIDENTS_BY_VEHICLE_SEVERITY_SQL = """
SELECT vehicle_type, injury_severity, count(*) AS n FROM accident_persons
GROUP BY vehicle_type, injury_severity"""

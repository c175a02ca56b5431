"""Audience queries: category associations, time rollups and taste changes."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators import audience
from viewledger.queries import inputs
from viewledger.queries import shared_sql as sql
from viewledger.sources import dataset

_BASKETS = f"""{sql.STATISTICS_CTES},
all_baskets AS (
    SELECT month, contract,
        coalesce(list(category ORDER BY category) FILTER (total_duration IS NOT NULL), []) AS items
    FROM long_totals GROUP BY ALL)"""


def taste_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find month-over-month taste changes per contract, with the categories gained and lost."""
    return audience.taste_changes(inputs.load_baskets(spark, data_dir))


TASTE_CHANGES_SQL = f"""
WITH {_BASKETS}
SELECT later.month, later.contract, array_to_string(earlier.items, '-') AS previous_taste,
    array_to_string(later.items, '-') AS taste,
    array_to_string(list_filter(later.items, lambda c: c NOT IN earlier.items), '-') AS gained,
    array_to_string(list_filter(earlier.items, lambda c: c NOT IN later.items), '-') AS lost
FROM all_baskets later JOIN all_baskets earlier ON later.contract = earlier.contract
    AND (earlier.month || '-01')::DATE + INTERVAL 1 MONTH = (later.month || '-01')::DATE
WHERE later.items != earlier.items"""


def taste_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between categories, with support, confidence and lift."""
    return audience.mine_association_rules(inputs.load_baskets(spark, data_dir))


TASTE_ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {sql.STATISTICS_CTES},
watched AS (SELECT month, contract, category FROM long_totals WHERE total_duration IS NOT NULL),
subsets(month, contract, items) AS (
    SELECT month, contract, [category] FROM watched
    UNION ALL
    SELECT month, contract, list_append(items, category)
    FROM subsets JOIN watched USING (month, contract) WHERE category > items[-1]),
itemsets AS (
    SELECT items, count(*) AS n, count(*) / (SELECT count(*) FROM totals) AS support
    FROM subsets GROUP BY items),
rules AS (SELECT *, unnest(items) AS consequent FROM itemsets)
SELECT array_to_string(given.items, '-') AS antecedent, consequent, rules.n AS baskets,
    rules.support, rules.n / given.n AS confidence, confidence / alone.support AS lift
FROM rules
JOIN itemsets given ON given.items = list_filter(rules.items, lambda c: c != consequent)
JOIN itemsets alone ON alone.items = [consequent]"""


def category_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of viewing time and exact contract counts by month, weekday and category."""
    return audience.build_time_rollup(dataset.daily_usage(spark, data_dir))


CATEGORY_TIME_ROLLUP_SQL = f"""
WITH entries AS (
    SELECT {sql.MONTH} AS m, strftime(log_date, '%a') AS w, category AS c, contract, total_duration
    FROM {sql.unpivot_sql("daily_usage", "contract, log_date")} WHERE total_duration IS NOT NULL)
SELECT coalesce(m, 'ALL') AS month, coalesce(w, 'ALL') AS weekday, coalesce(c, 'ALL') AS category,
    sum(total_duration)::BIGINT AS total_seconds, count(DISTINCT contract) AS contracts,
    total_seconds / contracts AS seconds_per_contract
FROM entries GROUP BY CUBE (m, w, c) HAVING count(*) > 0"""

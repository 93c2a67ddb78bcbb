"""DuckDB expressions and subqueries shared by the SQL versions of the queries."""

KEY = "country_code, indicator_code, sex_code, year"
SERIES_KEY = "country_code, indicator_code, sex_code"
STEP_YEARS = "(1994, 2004, 2014, 2024)"


def parse_code(expr: str) -> str:
    return f"split_part(coalesce({expr}, ''), ': ', 1)"


def parse_label(expr: str) -> str:
    return f"if(contains({expr}, ': '), {expr}[strpos({expr}, ': ') + 2:], NULL)"


def parse_unit(expr: str) -> str:
    return f"coalesce({parse_label(expr)}, {expr}, '')"


def status(expr: str) -> str:
    return f"coalesce(string_split({expr}, ': ')[2], {expr}, '')"


def trimmed(expr: str) -> str:
    return f"trim(coalesce({expr}, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _try_cast_matching(expr: str, pattern: str, sql_type: str) -> str:
    trimmed_expr = trimmed(expr)
    return f"if(regexp_full_match({trimmed_expr}, '{pattern}'), try_cast({trimmed_expr} AS {sql_type}), NULL)"


def year(expr: str) -> str:
    candidates = (expr, f"split_part({expr}, '-', 1)")
    return f"coalesce({', '.join(_try_cast_matching(candidate, '[+-]?[0-9]+', 'INTEGER') for candidate in candidates)})"


def number(expr: str) -> str:
    pattern = "(?i)[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
    return _try_cast_matching(expr, pattern, "DOUBLE")


def rounded(expr: str, scale: int = 2) -> str:
    """Build SQL that rounds half up on the decimal representation, so 1.005 becomes 1.01."""
    decimal_expr = f"try_cast(({expr})::VARCHAR AS DECIMAL(38, 20))"
    return f"coalesce(round({decimal_expr}, {scale})::DOUBLE, {expr})"


def percent_change(current: str, previous: str) -> str:
    return f"({current} - {previous}) / nullif({previous}, 0) * 100"


def row_counts(label_column: str, **relations: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label_column}, count(*) AS row_count FROM {relation}"
        for name, relation in relations.items()
    )


CATALOGUED_ROWS = f"""(
    SELECT raw_feed.*, indicator_code, domain,
           CASE WHEN {parse_label("ref_area")} IS NULL THEN 'country_label'
                WHEN {parse_label("indicator")} IS NULL THEN 'indicator_label'
                WHEN {year("time_period")} IS NULL THEN 'year' END AS reason
    FROM raw_feed JOIN indicator_catalog ON {parse_code("indicator")} = indicator_code
)"""

LOADABLE_ROWS = f"(SELECT * FROM {CATALOGUED_ROWS} WHERE reason IS NULL)"

TYPED_FEED = f"""(
    SELECT seq, {parse_code("ref_area")} AS country_code, indicator_code, {parse_code("sex")} AS sex_code,
           {year("time_period")} AS year, {number("obs_value")} AS value,
           {number("lower_bound")} AS lower_bound, {number("upper_bound")} AS upper_bound,
           coalesce(data_source, '') AS data_source, {status("obs_status")} AS obs_status
    FROM {LOADABLE_ROWS}
)"""

FEED_FACT = f"(SELECT row_number() OVER (ORDER BY seq) AS id, * EXCLUDE (seq) FROM {TYPED_FEED})"

FEED_COUNTRIES = f"""(
    SELECT {parse_code("ref_area")} AS country_code, arg_max({parse_label("ref_area")}, seq) AS country_name
    FROM {LOADABLE_ROWS} GROUP BY 1
)"""

FEED_INDICATORS = f"""(
    SELECT indicator_code, {parse_label("indicator")} AS indicator_name,
           {parse_unit("unit_measure")} AS unit_of_measure, domain
    FROM {LOADABLE_ROWS} QUALIFY seq = min(seq) OVER (PARTITION BY indicator_code)
)"""

CURRENT_VALUES = f"""(
    SELECT * FROM stored_fact WHERE isfinite(value) QUALIFY id = max(id) OVER (PARTITION BY {KEY})
)"""


def current_values_for_sex(sex: str) -> str:
    return f"(SELECT * FROM {CURRENT_VALUES} WHERE sex_code = '{sex}')"


CURRENT_TOTALS = current_values_for_sex("_T")

ORPHANS = """(
    SELECT 'country' AS check_type, country_code AS code, *
    FROM stored_fact ANTI JOIN stored_country USING (country_code)
    UNION ALL
    SELECT 'indicator', indicator_code, *
    FROM stored_fact ANTI JOIN stored_indicator USING (indicator_code)
    UNION ALL
    SELECT 'sex', sex_code, * FROM stored_fact ANTI JOIN sex_codes USING (sex_code)
)"""

KEYED_REVISIONS = """(
    SELECT DISTINCT * FROM obs_revisions
    WHERE country_code || indicator_code || sex_code || year IS NOT NULL
)"""

LATEST_REVISIONS = f"""(
    SELECT *, count(*) OVER (PARTITION BY {KEY}) AS revision_count
    FROM {KEYED_REVISIONS}
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY issued_at DESC, revision_id DESC) = 1
)"""


def with_country_meta(countries: str) -> str:
    return f"""
        SELECT c.country_code, c.country_name,
               if(m.country_code IS NULL, 'Unknown', m.region) AS region,
               if(m.country_code IS NULL, 'Unknown', m.income_group) AS income_group
        FROM {countries} c LEFT JOIN country_meta m ON c.country_code = m.country_code
    """


def mortality_2024(fact: str = "stored_fact", sex: str = "_T") -> str:
    filter_values = f"('CME_MRY0T4', '{sex}', 2024)"
    return f"(SELECT * FROM {fact} WHERE (indicator_code, sex_code, year) = {filter_values})"


def trend_report(fact: str, countries: str) -> str:
    return f"""
        SELECT country_name, year, {rounded("value")} AS deaths_per_1000_live_births,
               {rounded("previous")} AS prev_decade_rate,
               {rounded(percent_change("value", "previous"))} AS pct_change
        FROM (
            SELECT *, lag(value) OVER (PARTITION BY country_name ORDER BY year, id) AS previous
            FROM {fact} JOIN {countries} USING (country_code)
            WHERE (indicator_code, sex_code) = ('CME_MRY0T4', '_T') AND year IN {STEP_YEARS}
        )
    """


def benchmark(rates: str, countries: str, mean_sql: str) -> str:
    return f"""
        SELECT country_name, {rounded("value")} AS mortality_rate,
               {rounded("mean")} AS regional_avg,
               if(value > mean, 'Above Average', 'Below Average') AS status
        FROM (SELECT *, ({mean_sql}) AS mean FROM {rates}) JOIN {countries} USING (country_code)
    """


def benchmark_view(fact: str, countries: str) -> str:
    rates = mortality_2024(fact)
    return benchmark(rates, countries, f"SELECT {rounded('avg(value)')} FROM {rates}")

"""Reference SQL (DuckDB dialect) for the loan-book jobs, written straight from their definitions.

Tests run these over the same Parquet tables (registered as views under their table names) and compare
them with the Spark jobs. They restate each definition row by row, with no shared code with the jobs.
"""

from __future__ import annotations

PERIODS = 10
# The rating scale, best to worst, with its codes.
SCALE_VALUES = "('AAA', 1), ('AA', 2), ('A', 3), ('BBB', 4), ('BB', 5), ('B', 6), ('C', 7), ('D', 8)"


def _norm(col: str) -> str:
    return (f"CASE {col} WHEN '1' THEN 'AAA' WHEN '2' THEN 'AA' WHEN '3' THEN 'A' WHEN '4' THEN 'BBB' "
            f"WHEN '5' THEN 'BB' WHEN '6' THEN 'B' WHEN '7' THEN 'C' WHEN '8' THEN 'D' ELSE {col} END")


def _long() -> str:
    parts = []
    for t in range(1, PERIODS + 1):
        prev_r = _norm(f"rating_{t - 1}") if t > 1 else "NULL::VARCHAR"
        prev_c = f"rating_code_{t - 1}" if t > 1 else "NULL::INTEGER"
        parts.append(f"SELECT borrower_number, {t} AS period, {_norm(f'rating_{t}')} AS rating, {prev_r} AS prev_rating, "
                     f"rating_code_{t} AS code, {prev_c} AS prev_code, lgd_pct_{t} AS lgd, ead_{t} AS ead "
                     f"FROM borrower_ratings")
    return " UNION ALL ".join(parts)


_BASE = f"""scale AS (SELECT * FROM (VALUES {SCALE_VALUES}) s(rating, code)),
panel AS ({_long()})"""

TRANSITION_MATRIX = f"""WITH {_BASE},
pairs AS (SELECT period, prev_rating, rating FROM panel
          WHERE period >= 2 AND prev_rating IN (SELECT rating FROM scale) AND rating IS NOT NULL),
den AS (SELECT period, prev_rating, count(*) AS d FROM pairs GROUP BY period, prev_rating),
num AS (SELECT period, prev_rating, rating, count(*) AS n FROM pairs
        WHERE rating IN (SELECT rating FROM scale) GROUP BY period, prev_rating, rating),
grid AS (SELECT r.range AS period, a.rating AS from_rating, b.rating AS to_rating
         FROM range(2, {PERIODS + 1}) r, scale a, scale b)
SELECT g.period::INTEGER AS period, g.from_rating, g.to_rating, coalesce(num.n, 0)::BIGINT AS n,
       CASE WHEN den.d > 0 THEN coalesce(num.n, 0)::DOUBLE / den.d ELSE 0.0 END AS probability
FROM grid g
LEFT JOIN num ON num.period = g.period AND num.prev_rating = g.from_rating AND num.rating = g.to_rating
LEFT JOIN den ON den.period = g.period AND den.prev_rating = g.from_rating"""

PD_BY_RATING = f"""SELECT period, from_rating AS rating, probability AS pd FROM ({TRANSITION_MATRIX}) tm
WHERE to_rating = 'D'"""

PORTFOLIO_PD = f"""WITH {_BASE},
pd AS ({PD_BY_RATING}),
rated AS (SELECT period, count(*) AS n FROM panel WHERE rating IS NOT NULL GROUP BY period),
held AS (SELECT period, rating, count(*) AS h FROM panel GROUP BY period, rating)
SELECT r.range::INTEGER AS period,
       coalesce((SELECT sum(held.h::DOUBLE / rated.n * pd.pd) FROM held JOIN rated ON rated.period = held.period
                 JOIN pd ON pd.period = held.period AND pd.rating = held.rating
                 WHERE held.period = r.range), 0.0) AS portfolio_pd
FROM range(2, {PERIODS + 1}) r"""

EXPECTED_LOSS_BY_RATING = f"""WITH {_BASE},
pd AS ({PD_BY_RATING}),
grp AS (SELECT period, rating, avg(lgd) AS mean_lgd, sum(ead) AS sum_ead FROM panel GROUP BY period, rating),
grid AS (SELECT r.range AS period, s.rating FROM range(2, {PERIODS + 1}) r, scale s)
SELECT g.period::INTEGER AS period, g.rating,
       CASE WHEN g.rating = 'D' THEN 1.0 ELSE coalesce(pd.pd, 0.0) END AS pd_used,
       grp.mean_lgd, coalesce(grp.sum_ead, 0.0) AS total_ead,
       CASE WHEN grp.mean_lgd IS NULL THEN 0.0
            ELSE (CASE WHEN g.rating = 'D' THEN 1.0 ELSE coalesce(pd.pd, 0.0) END) * grp.mean_lgd / 100
                 * coalesce(grp.sum_ead, 0.0) END AS expected_loss
FROM grid g LEFT JOIN grp ON grp.period = g.period AND grp.rating = g.rating
LEFT JOIN pd ON pd.period = g.period AND pd.rating = g.rating"""

PORTFOLIO_EXPECTED_LOSS = f"""SELECT period, sum(expected_loss) AS expected_loss
FROM ({EXPECTED_LOSS_BY_RATING}) e GROUP BY period"""

CUMULATIVE_PD_BY_RATING = f"""WITH pd AS ({PD_BY_RATING})
SELECT h.period AS horizon, h.rating,
       (SELECT product(1 - p.pd) FROM pd p WHERE p.rating = h.rating AND p.period <= h.period) AS survival,
       1 - (SELECT product(1 - p.pd) FROM pd p WHERE p.rating = h.rating AND p.period <= h.period) AS cumulative_pd
FROM pd h"""

PORTFOLIO_CUMULATIVE_PD = f"""WITH {_BASE},
c AS ({CUMULATIVE_PD_BY_RATING}),
first_mix AS (SELECT rating, count(*)::DOUBLE / (SELECT count(*) FROM panel WHERE period = 1 AND rating IS NOT NULL) AS w
              FROM panel WHERE period = 1 AND rating IN (SELECT rating FROM scale) GROUP BY rating)
SELECT c.horizon, sum(coalesce(first_mix.w, 0.0) * c.cumulative_pd) AS cumulative_pd
FROM c LEFT JOIN first_mix ON first_mix.rating = c.rating GROUP BY c.horizon"""

RATING_DISTRIBUTION = f"""WITH {_BASE},
grid AS (SELECT r.range AS period, s.rating, s.code FROM range(1, {PERIODS + 1}) r, scale s)
SELECT g.period::INTEGER AS period, g.rating,
       (SELECT count(*) FROM panel p WHERE p.period = g.period AND p.code = g.code)::BIGINT AS borrowers
FROM grid g"""

RATING_DISTRIBUTION_COMPARE = f"""SELECT rating, period AS year, borrowers FROM ({RATING_DISTRIBUTION}) d
WHERE period IN (1, {PERIODS})"""

RATING_RETENTION = f"""WITH {_BASE},
yearly AS (SELECT r.range AS period, s.rating, s.code,
                  (SELECT count(*) FROM panel p WHERE p.period = r.range AND p.prev_code = s.code AND p.code = s.code) AS stay,
                  (SELECT count(*) FROM panel p WHERE p.period = r.range AND p.prev_code = s.code AND p.code IS NOT NULL) AS den
           FROM range(2, {PERIODS + 1}) r, scale s),
avg_r AS (SELECT rating, code, avg(CASE WHEN den > 0 THEN stay::DOUBLE / den ELSE 0.0 END) AS avg_retention
          FROM yearly GROUP BY rating, code)
SELECT rating, avg_retention, (row_number() OVER (ORDER BY avg_retention DESC, code))::INTEGER AS rank FROM avg_r"""

DOWNGRADE_INTENSITY = f"""WITH {_BASE}
SELECT (period - 1)::INTEGER AS from_period, period::INTEGER AS to_period,
       count(*) FILTER (WHERE prev_code BETWEEN 1 AND 8 AND code BETWEEN 1 AND 8 AND code > prev_code)::BIGINT AS downgrades,
       count(*) FILTER (WHERE prev_code BETWEEN 1 AND 8 AND code BETWEEN 1 AND 8 AND code < prev_code)::BIGINT AS upgrades,
       (count(*) FILTER (WHERE prev_code BETWEEN 1 AND 8 AND code BETWEEN 1 AND 8 AND code > prev_code)
        - count(*) FILTER (WHERE prev_code BETWEEN 1 AND 8 AND code BETWEEN 1 AND 8 AND code < prev_code))::DOUBLE
        / count(*) AS intensity
FROM panel WHERE period >= 2 GROUP BY period"""

AVERAGE_RATING_SHIFT = f"""WITH {_BASE},
m AS (SELECT period, avg(code) FILTER (WHERE code BETWEEN 1 AND 8) AS mean_code FROM panel GROUP BY period)
SELECT a.period::INTEGER AS from_period, b.period::INTEGER AS to_period, a.mean_code AS mean_code_start,
       b.mean_code AS mean_code_end, b.mean_code - a.mean_code AS shift
FROM m a JOIN m b ON b.period = a.period + 1"""

WORST_RISK_PERIOD = f"""SELECT from_period, to_period, intensity FROM ({DOWNGRADE_INTENSITY}) d
ORDER BY intensity DESC, to_period LIMIT 1"""

SCENARIO_LGD_MULTIPLIERS = "WITH first_rows AS (SELECT * FROM stress_scenarios s WHERE group_no IS NOT NULL AND line_no = " \
    "(SELECT min(line_no) FROM stress_scenarios x WHERE x.group_no = s.group_no)) " + " UNION ALL ".join(
        f"SELECT group_no::INTEGER AS scenario_id, {t} AS period, year_{t} AS multiplier FROM first_rows"
        for t in range(1, PERIODS + 1))

SCENARIO_RATING_MAP = "WITH first_rows AS (SELECT * FROM stress_scenarios s WHERE group_no IS NOT NULL AND line_no = " \
    "(SELECT min(line_no) FROM stress_scenarios x WHERE x.group_no = s.group_no)) " + " UNION ALL ".join(
        f"SELECT group_no::INTEGER AS scenario_id, '{r}' AS from_rating, {r.lower()} AS to_rating FROM first_rows"
        for r in ("AAA", "AA", "A", "BBB", "BB", "B", "C", "D"))


def _lgd_stress(scenario_filter: str) -> str:
    return f"""WITH {_BASE},
pd AS ({PD_BY_RATING}),
mult AS (SELECT * FROM ({SCENARIO_LGD_MULTIPLIERS}) m WHERE {scenario_filter}),
stressed AS (SELECT m.scenario_id, p.period, p.rating,
                    CASE WHEN p.lgd * m.multiplier > 100 THEN 100.0 ELSE p.lgd * m.multiplier END AS s_lgd, p.ead
             FROM panel p JOIN mult m ON m.period = p.period WHERE p.rating IN (SELECT rating FROM scale)),
grp AS (SELECT scenario_id, period, rating, avg(s_lgd) AS stressed_mean_lgd FROM stressed
        GROUP BY scenario_id, period, rating),
ead AS (SELECT period, rating, avg(ead) AS mean_ead, sum(ead) AS total_ead FROM panel GROUP BY period, rating),
grid AS (SELECT DISTINCT m.scenario_id, r.range AS period, s.rating FROM mult m, range(2, {PERIODS + 1}) r, scale s),
terms AS (SELECT g.scenario_id::INTEGER AS scenario_id, g.period::INTEGER AS period, g.rating, grp.stressed_mean_lgd,
                 ead.mean_ead, coalesce(ead.total_ead, 0.0) AS total_ead, coalesce(pd.pd, 0.0) AS pd
          FROM grid g LEFT JOIN grp ON grp.scenario_id = g.scenario_id AND grp.period = g.period AND grp.rating = g.rating
          LEFT JOIN ead ON ead.period = g.period AND ead.rating = g.rating
          LEFT JOIN pd ON pd.period = g.period AND pd.rating = g.rating)"""


LGD_STRESS_BY_RATING = _lgd_stress("scenario_id = 11") + """
SELECT scenario_id, period, rating, stressed_mean_lgd, mean_ead,
       CASE WHEN stressed_mean_lgd IS NULL OR mean_ead IS NULL THEN 0.0
            ELSE pd * stressed_mean_lgd / 100 * mean_ead END AS el_per_borrower
FROM terms"""


def _impact(scenario_filter: str) -> str:
    return _lgd_stress(scenario_filter) + f""",
base AS ({PORTFOLIO_EXPECTED_LOSS}),
st AS (SELECT scenario_id, period,
              sum(CASE WHEN stressed_mean_lgd IS NULL THEN 0.0 ELSE pd * stressed_mean_lgd / 100 * total_ead END)
              AS stressed_el FROM terms GROUP BY scenario_id, period)
SELECT st.scenario_id, st.period, base.expected_loss AS base_el, st.stressed_el,
       st.stressed_el - base.expected_loss AS difference,
       CASE WHEN base.expected_loss > 0 THEN 100 * (st.stressed_el - base.expected_loss) / base.expected_loss
            ELSE 0.0 END AS pct_change
FROM st JOIN base ON base.period = st.period"""


LGD_STRESS_IMPACT = _impact("scenario_id = 11")
SCENARIO_SWEEP_STRESS_LOSS = f"SELECT scenario_id, period, stressed_el, pct_change FROM ({_impact('TRUE')}) x"
LGD_STRESS_SUMMARY = f"""WITH i AS ({LGD_STRESS_IMPACT})
SELECT scenario_id, avg(pct_change) AS mean_pct_change, max(pct_change) AS max_pct_change,
       (SELECT min(period) FROM i j WHERE j.scenario_id = i.scenario_id
        AND j.pct_change = (SELECT max(pct_change) FROM i k WHERE k.scenario_id = i.scenario_id))::INTEGER AS max_period,
       max(CASE WHEN period = {PERIODS} THEN stressed_el END) AS last_stressed_el
FROM i GROUP BY scenario_id"""

APPLY_MIGRATION_SCENARIO = f"""WITH m AS (SELECT from_rating, to_rating FROM ({SCENARIO_RATING_MAP}) x WHERE scenario_id = 11)
SELECT b.borrower_number, {_norm('b.rating_9')} AS rating_9, {_norm('b.rating_10')} AS rating_10,
       m.to_rating AS stressed_rating
FROM borrower_ratings b LEFT JOIN m ON m.from_rating = {_norm('b.rating_9')}"""

_APPLIED_WITH_VALUES = f"""WITH m AS (SELECT from_rating, to_rating FROM ({SCENARIO_RATING_MAP}) x WHERE scenario_id = 11)
SELECT {_norm('b.rating_9')} AS rating_9, {_norm('b.rating_10')} AS rating_10, m.to_rating AS stressed_rating,
       b.lgd_pct_10 AS lgd, b.ead_10 AS ead
FROM borrower_ratings b LEFT JOIN m ON m.from_rating = {_norm('b.rating_9')}"""

MIGRATION_STRESS_LOSS = f"""WITH {_BASE},
pd AS ({PD_BY_RATING}),
a AS ({_APPLIED_WITH_VALUES}),
counted AS (SELECT a.rating_9, coalesce((SELECT pd.pd FROM pd WHERE pd.period = {PERIODS}
                                         AND pd.rating = a.stressed_rating), 0.0) * a.lgd / 100 * a.ead AS loss
            FROM a WHERE a.rating_9 IN (SELECT rating FROM scale) AND a.stressed_rating IS NOT NULL
            AND a.lgd IS NOT NULL AND a.ead IS NOT NULL),
per AS (SELECT s.rating AS rating_9, count(c.loss)::BIGINT AS rows, coalesce(sum(c.loss), 0.0) AS stressed_el
        FROM scale s LEFT JOIN counted c ON c.rating_9 = s.rating GROUP BY s.rating)
SELECT 11 AS scenario_id, rating_9, rows, stressed_el FROM per
UNION ALL SELECT 11, 'TOTAL', sum(rows)::BIGINT, sum(stressed_el) FROM per"""

MIGRATION_STRESS_IMPACT = f"""WITH l AS ({MIGRATION_STRESS_LOSS}), b AS ({PORTFOLIO_EXPECTED_LOSS})
SELECT 11 AS scenario_id, b.expected_loss AS base_el, l.stressed_el, l.stressed_el - b.expected_loss AS difference,
       CASE WHEN b.expected_loss > 0 THEN 100 * (l.stressed_el - b.expected_loss) / b.expected_loss ELSE 0.0 END
       AS pct_change
FROM l, b WHERE l.rating_9 = 'TOTAL' AND b.period = {PERIODS}"""

MIGRATION_STRESS_DISTRIBUTION = f"""WITH scale AS (SELECT * FROM (VALUES {SCALE_VALUES}) s(rating, code)),
a AS ({APPLY_MIGRATION_SCENARIO})
SELECT 11 AS scenario_id, s.rating,
       (SELECT count(*) FROM a WHERE a.rating_10 = s.rating)::BIGINT AS actual,
       (SELECT count(*) FROM a WHERE a.stressed_rating = s.rating)::BIGINT AS stressed,
       ((SELECT count(*) FROM a WHERE a.stressed_rating = s.rating)
        - (SELECT count(*) FROM a WHERE a.rating_10 = s.rating))::BIGINT AS change
FROM scale s"""

MIGRATION_STRESS_MOVES = f"""WITH scale AS (SELECT * FROM (VALUES {SCALE_VALUES}) s(rating, code)),
a AS ({APPLY_MIGRATION_SCENARIO}),
c AS (SELECT p.code AS c9, q.code AS cs, a.stressed_rating, a.rating_10 FROM a
      LEFT JOIN scale p ON p.rating = a.rating_9 LEFT JOIN scale q ON q.rating = a.stressed_rating)
SELECT 11 AS scenario_id,
       count(*) FILTER (WHERE cs > c9)::BIGINT AS downgrades, count(*) FILTER (WHERE cs < c9)::BIGINT AS upgrades,
       count(*) FILTER (WHERE cs = c9)::BIGINT AS unchanged,
       100.0 * count(*) FILTER (WHERE cs > c9) / count(*) AS downgrade_pct,
       100.0 * count(*) FILTER (WHERE cs < c9) / count(*) AS upgrade_pct,
       100.0 * count(*) FILTER (WHERE cs = c9) / count(*) AS unchanged_pct,
       (count(*) FILTER (WHERE stressed_rating = 'D') - count(*) FILTER (WHERE rating_10 = 'D'))::BIGINT AS net_defaults
FROM c"""

LGD_BOX_STATS = f"""WITH {_BASE},
v AS (SELECT period, rating, lgd FROM panel WHERE lgd IS NOT NULL AND rating IN (SELECT rating FROM scale)),
q AS (SELECT period, rating, count(*) AS n, quantile_cont(lgd, 0.25) AS q1, quantile_cont(lgd, 0.5) AS median,
             quantile_cont(lgd, 0.75) AS q3 FROM v GROUP BY period, rating)
SELECT q.period::INTEGER AS period, q.rating, q.n::BIGINT AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v.lgd) FILTER (WHERE v.lgd >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.lgd) FILTER (WHERE v.lgd <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.lgd < q.q1 - 1.5 * (q.q3 - q.q1) OR v.lgd > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT
       AS outliers
FROM q JOIN v ON v.period = q.period AND v.rating = q.rating
GROUP BY q.period, q.rating, q.n, q.q1, q.median, q.q3"""

NORMALIZE_RATINGS = "WITH cells AS (" + " UNION ALL ".join(
    f"SELECT rating_{t} AS raw FROM borrower_ratings" for t in range(1, PERIODS + 1)) + f"""),
scale AS (SELECT * FROM (VALUES {SCALE_VALUES}) s(rating, code))
SELECT c.raw, {_norm('c.raw')} AS rating, s.code::INTEGER AS rating_code, count(*)::BIGINT AS cells
FROM cells c LEFT JOIN scale s ON s.rating = {_norm('c.raw')}
WHERE c.raw IS NOT NULL GROUP BY c.raw, s.code"""

WIDE_TO_PANEL = " UNION ALL ".join(
    f"SELECT borrower_number, {t}::INTEGER AS period, rating_code_{t} AS rating_code, {_norm(f'rating_{t}')} AS rating, "
    f"amount_{t} AS amount, lgd_pct_{t} AS lgd_pct, ead_{t} AS ead FROM borrower_ratings" for t in range(1, PERIODS + 1))

CREDIT_RISK_REPORT = f"""WITH {_BASE},
b AS (SELECT period, count(*) FILTER (WHERE rating IN (SELECT rating FROM scale))::BIGINT AS borrowers
      FROM panel GROUP BY period)
SELECT b.period::INTEGER AS period, b.borrowers, pp.portfolio_pd, el.expected_loss, c.cumulative_pd,
       i.stressed_el, i.pct_change AS el_change_pct
FROM b JOIN ({PORTFOLIO_PD}) pp ON pp.period = b.period
JOIN ({PORTFOLIO_EXPECTED_LOSS}) el ON el.period = b.period
JOIN ({PORTFOLIO_CUMULATIVE_PD}) c ON c.horizon = b.period
JOIN ({LGD_STRESS_IMPACT}) i ON i.period = b.period"""

STRESS_SKIP_REPORT = f"""WITH {_BASE},
named AS (SELECT period, CASE WHEN rating IS NULL THEN 'UNRATED' WHEN rating IN (SELECT rating FROM scale) THEN rating
                 ELSE 'OFF_SCALE' END AS rating, lgd, ead FROM panel WHERE period >= 2),
names AS (SELECT rating FROM scale UNION ALL SELECT 'OFF_SCALE' UNION ALL SELECT 'UNRATED')
SELECT CAST(r.range AS INTEGER) AS period, s.rating, count(n.period) AS rows,
       count(n.period) FILTER (WHERE n.lgd IS NULL) AS null_lgd, count(n.period) FILTER (WHERE n.ead IS NULL) AS null_ead,
       count(n.period) FILTER (WHERE n.lgd IS NULL OR n.ead IS NULL OR length(n.rating) > 3) AS skipped
FROM range(2, {PERIODS + 1}) r CROSS JOIN names s
LEFT JOIN named n ON n.period = r.range AND n.rating = s.rating GROUP BY r.range, s.rating"""

def _cell_checks(t: int) -> str:
    letter, code, on_scale = _norm(f"rating_{t}"), f"rating_code_{t}", f"SELECT rating FROM (VALUES {SCALE_VALUES}) s(rating, code)"
    checks = {
        "letter_off_scale": f"{letter} NOT IN ({on_scale})", "code_off_scale": f"{code} NOT BETWEEN 1 AND 8",
        "blocks_disagree": f"{letter} <> (SELECT rating FROM (VALUES {SCALE_VALUES}) s(rating, code) WHERE code = {code})"
                           f" AND {letter} IN ({on_scale})",
        "one_block_null": f"(rating_{t} IS NULL) <> ({code} IS NULL)", "lgd_out_of_range": f"lgd_pct_{t} NOT BETWEEN 0 AND 100",
        "loss_data_null": f"{letter} IN ({on_scale}) AND (lgd_pct_{t} IS NULL OR ead_{t} IS NULL)"}
    return " UNION ALL ".join(f"SELECT {t}::INTEGER AS period, '{name}' AS \"check\", count(*) FILTER (WHERE {fault}) AS failed "
                              "FROM borrower_ratings" for name, fault in checks.items())


LOAN_BOOK_VALIDATE = f"""WITH distinct_rows AS (SELECT DISTINCT * FROM borrower_ratings),
numbers AS (SELECT borrower_number, count(*) AS n FROM distinct_rows GROUP BY borrower_number)
{" UNION ALL ".join(_cell_checks(t) for t in range(1, PERIODS + 1))}
UNION ALL SELECT 0, 'repeated_record', (SELECT count(*) FROM borrower_ratings) - (SELECT count(*) FROM distinct_rows)
UNION ALL SELECT 0, 'conflicting_record', coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT FROM numbers"""

LOAN_LOSS_PROVISIONS = f"""WITH {_BASE},
year AS (SELECT from_rating, to_rating, CASE WHEN from_rating <> 'D' THEN probability WHEN to_rating = 'D' THEN 1.0 ELSE 0.0 END AS p
         FROM ({TRANSITION_MATRIX}) tm WHERE period = {PERIODS}),
ahead1 AS (SELECT from_rating AS rating, p AS pd FROM year WHERE to_rating = 'D'),
{", ".join(f"ahead{n} AS (SELECT from_rating AS rating, sum(p * pd) AS pd FROM year JOIN ahead{n - 1} a ON a.rating = to_rating "
           f"GROUP BY from_rating)" for n in range(2, 6))},
held AS (SELECT borrower_number, {_norm(f"rating_{PERIODS}")} AS rating, lgd_pct_{PERIODS} AS lgd, ead_{PERIODS} AS ead,
                list_filter([{", ".join(_norm(f"rating_{t}") for t in range(1, PERIODS + 1))}],
                            lambda r: r IN ('AAA', 'AA', 'A', 'BBB', 'BB', 'B', 'C', 'D'))[1] AS first_rating
         FROM borrower_ratings),
staged AS (SELECT h.*, CASE WHEN h.rating = 'D' THEN 3 WHEN now.code - first.code >= 2 THEN 2 ELSE 1 END AS stage
           FROM held h JOIN scale now ON now.rating = h.rating JOIN scale first ON first.rating = h.first_rating)
SELECT borrower_number, first_rating, s.rating, stage, ahead1.pd AS pd_year, ahead5.pd AS pd_life,
       CASE WHEN NOT isnan(lgd) AND NOT isnan(ead)
            THEN CASE stage WHEN 1 THEN ahead1.pd ELSE ahead5.pd END * lgd / 100 * ead END AS provision
FROM staged s JOIN ahead1 ON ahead1.rating = s.rating JOIN ahead5 ON ahead5.rating = s.rating"""


QUERIES = {
    "loan_loss_provisions": LOAN_LOSS_PROVISIONS,
    "stress_skip_report": STRESS_SKIP_REPORT,
    "loan_book_validate": LOAN_BOOK_VALIDATE,
    "normalize_ratings": NORMALIZE_RATINGS,
    "wide_to_panel": WIDE_TO_PANEL,
    "rating_distribution": RATING_DISTRIBUTION,
    "rating_distribution_compare": RATING_DISTRIBUTION_COMPARE,
    "transition_matrix": TRANSITION_MATRIX,
    "pd_by_rating": PD_BY_RATING,
    "portfolio_pd": PORTFOLIO_PD,
    "expected_loss_by_rating": EXPECTED_LOSS_BY_RATING,
    "portfolio_expected_loss": PORTFOLIO_EXPECTED_LOSS,
    "cumulative_pd_by_rating": CUMULATIVE_PD_BY_RATING,
    "portfolio_cumulative_pd": PORTFOLIO_CUMULATIVE_PD,
    "scenario_lgd_multipliers": SCENARIO_LGD_MULTIPLIERS,
    "scenario_rating_map": SCENARIO_RATING_MAP,
    "lgd_stress_by_rating": LGD_STRESS_BY_RATING,
    "lgd_stress_impact": LGD_STRESS_IMPACT,
    "lgd_stress_summary": LGD_STRESS_SUMMARY,
    "scenario_sweep_stress_loss": SCENARIO_SWEEP_STRESS_LOSS,
    "apply_migration_scenario": APPLY_MIGRATION_SCENARIO,
    "migration_stress_loss": MIGRATION_STRESS_LOSS,
    "migration_stress_impact": MIGRATION_STRESS_IMPACT,
    "migration_stress_distribution": MIGRATION_STRESS_DISTRIBUTION,
    "migration_stress_moves": MIGRATION_STRESS_MOVES,
    "rating_retention": RATING_RETENTION,
    "downgrade_intensity": DOWNGRADE_INTENSITY,
    "average_rating_shift": AVERAGE_RATING_SHIFT,
    "worst_risk_period": WORST_RISK_PERIOD,
    "lgd_box_stats": LGD_BOX_STATS,
    "credit_risk_report": CREDIT_RISK_REPORT,
}

"""DuckDB SQL equivalents of the jobs in ``rollbook.jobs.summary``, plus shared SQL fragments.

Names ending in ``_CTES`` hold comma-separated common table expressions.
"""

from __future__ import annotations

from rollbook.sources.schemas import (
    PRIMARY_SLOT_COLUMNS,
    SECONDARY_SLOT_COLUMNS,
    SUMMARY_COLUMNS,
)

COLUMNS = ", ".join(SUMMARY_COLUMNS)


def format_integer_sql(expr: str) -> str:
    return f"CASE WHEN {expr} NOT BETWEEN -99 AND 999 THEN '*' ELSE {expr}::VARCHAR END"


def format_days_sql(expr: str) -> str:
    return f"""CASE WHEN abs(round({expr}, 2)) <= 9999.99
                    THEN round({expr}, 2)::DECIMAL(38, 2)::VARCHAR END"""


def format_percent_sql(expr: str) -> str:
    return f"""CASE WHEN round({expr}, 2) BETWEEN -99.99 AND 999.99
                    THEN round({expr}, 2)::DECIMAL(38, 2)::VARCHAR || '%' END"""


def build_reconciliation_ctes(extracts_query: str) -> str:
    """Build CTEs that reconcile and format each ``extract_date`` in ``extracts_query`` independently."""
    return f"""
extracted AS (
    SELECT {COLUMNS}, extract_date FROM ({extracts_query})
    WHERE coalesce(p_school_id, s_school_id) IS NOT NULL
),
counted AS (
    SELECT *, count(student_number) OVER (PARTITION BY student_number, extract_date) AS row_count
    FROM extracted
),
pairs AS (
    SELECT own, other,
           list_sort([own.s_school, other.s_school]) = ['Academy', 'Campus'] AS both_programs
    FROM extracted own JOIN extracted other USING (student_number, extract_date)
),
outcomes AS (
    SELECT unnest([
        CASE WHEN own.p_school <> other.p_school AND own.p_nine_date > other.p_nine_date
             THEN own END,
        CASE WHEN both_programs AND own.p_school IS NOT NULL AND own.s_pct < other.s_pct
             THEN struct_update(own, s_school := 'Central') END,
        CASE WHEN both_programs AND own.p_school IS NULL AND own.s_pct > other.s_pct
             THEN struct_update(
                 other, last_name := own.last_name, first_name := own.first_name,
                 p_school := 'Central', p_school_id := own.s_school_id,
                 p_nine_date := own.s_nine_date, p_pct := own.s_pct,
                 p_absent_days := own.s_absent_days, p_sched_days := own.s_sched_days,
                 s_school := 'Central') END
    ]) AS kept FROM pairs
),
reconciled AS (
    SELECT * EXCLUDE (row_count) FROM counted WHERE row_count < 2
    UNION ALL
    SELECT DISTINCT kept.* FROM outcomes WHERE kept IS NOT NULL
),
summary_texts AS (
    SELECT DISTINCT student_number, extract_date, field[1]::BIGINT AS attribute_id,
           field[2] AS value
    FROM (
        SELECT *, unnest([
            (4134, p_school), (4539, s_school),
            (4130, {format_integer_sql("p_school_id")}), (4131, {format_integer_sql("s_school_id")}),
            (4125, strftime(p_nine_date, '%m/%d/%Y')), (4126, strftime(s_nine_date, '%m/%d/%Y')),
            (4122, {format_percent_sql("p_pct * 100")}), (4127, {format_percent_sql("s_pct * 100")}),
            (4123, {format_days_sql("p_absent_days")}), (4128, {format_days_sql("s_absent_days")}),
            (4124, {format_integer_sql("p_sched_days")}), (4129, s_sched_days::VARCHAR)
        ]) AS field FROM reconciled
    )
)"""


CURRENT_EXTRACT = "SELECT *, DATE '9999-12-31' AS extract_date FROM attendance_summary"
SUMMARY_CTES = build_reconciliation_ctes(CURRENT_EXTRACT)

PEOPLE_CTES = """
people AS (
    SELECT person.person_id, student_number, person_identity.person_id AS owner_id,
           last_name, first_name
    FROM person JOIN person_identity ON identity_id = current_identity_id
)"""

EXTRACT_SUMMARY = f"WITH {SUMMARY_CTES} SELECT {COLUMNS} FROM extracted"
FIND_CONFLICTS = (
    f"WITH {SUMMARY_CTES} SELECT {COLUMNS} FROM counted WHERE row_count > 1"
)
DROP_CONFLICTS = (
    f"WITH {SUMMARY_CTES} SELECT {COLUMNS} FROM counted WHERE row_count < 2"
)
RECONCILE_STUDENTS = f"WITH {SUMMARY_CTES} SELECT {COLUMNS} FROM reconciled"

PICK_LATER_PRIMARY = f"""
WITH {SUMMARY_CTES}
SELECT DISTINCT own.* EXCLUDE (extract_date) FROM pairs
WHERE own.p_school <> other.p_school AND own.p_nine_date > other.p_nine_date"""

PICK_LOWER_SECONDARY = f"""
WITH {SUMMARY_CTES}
SELECT DISTINCT own.* EXCLUDE (extract_date) REPLACE ('Central' AS s_school) FROM pairs
WHERE both_programs AND own.p_school IS NOT NULL AND own.s_pct < other.s_pct"""

PROMOTE_SECONDARY = f"""
WITH {SUMMARY_CTES}
SELECT DISTINCT own.student_number, own.last_name, own.first_name, 'Central' AS p_school,
       {", ".join(f"own.{s} AS {p}" for p, s in zip(PRIMARY_SLOT_COLUMNS[1:], SECONDARY_SLOT_COLUMNS[1:]))},
       'Central' AS s_school, {", ".join(f"other.{s}" for s in SECONDARY_SLOT_COLUMNS[1:])}
FROM pairs WHERE both_programs AND own.p_school IS NULL AND own.s_pct > other.s_pct"""

RECONCILE_ONE_ROW_PER_STUDENT = f"""
WITH {SUMMARY_CTES},
named AS (
    SELECT DISTINCT ON (student_number) student_number, last_name, first_name,
           count(DISTINCT s_school) OVER (PARTITION BY student_number) > 1 AS merges
    FROM extracted WHERE student_number IS NOT NULL ORDER BY last_name, first_name
),
latest AS (
    SELECT DISTINCT ON (student_number) student_number, {", ".join(PRIMARY_SLOT_COLUMNS)} FROM extracted
    WHERE p_school IS NOT NULL ORDER BY p_nine_date DESC, {", ".join(PRIMARY_SLOT_COLUMNS)}
),
lowest AS (
    SELECT DISTINCT ON (student_number) student_number, {", ".join(SECONDARY_SLOT_COLUMNS)} FROM extracted
    WHERE s_school IS NOT NULL ORDER BY s_pct, {", ".join(SECONDARY_SLOT_COLUMNS)}
),
promoted AS (
    SELECT DISTINCT ON (student_number) student_number, 'Central', {", ".join(SECONDARY_SLOT_COLUMNS[1:])}
    FROM extracted e ANTI JOIN latest USING (student_number)
    WHERE s_school <> (SELECT s_school FROM lowest WHERE student_number = e.student_number)
    ORDER BY s_pct DESC, {", ".join(SECONDARY_SLOT_COLUMNS)}
)
SELECT * EXCLUDE (merges) REPLACE (if(merges, 'Central', s_school) AS s_school)
FROM named
LEFT JOIN (FROM latest UNION ALL FROM promoted) USING (student_number)
LEFT JOIN lowest USING (student_number)"""

STUDENTS_LOST_IN_RECONCILIATION = f"""
WITH {SUMMARY_CTES}
SELECT student_number, count(*) AS row_count,
       CASE WHEN count(DISTINCT extracted) = 1 THEN 'copies'
            WHEN count(DISTINCT p_school) > 1 THEN 'primary_dates'
            WHEN list_has_all(list(s_school), ['Academy', 'Campus']) THEN 'program_shares'
            ELSE 'no_rule' END AS reason
FROM extracted ANTI JOIN reconciled USING (student_number)
WHERE student_number IS NOT NULL GROUP BY student_number"""

SUMMARY_ATTRIBUTES = (
    f"WITH {SUMMARY_CTES} SELECT * EXCLUDE (extract_date) FROM summary_texts"
)

UNFORMATTABLE_FIGURES = f"""
WITH {SUMMARY_CTES},
cells AS (
    SELECT student_number, unnest([4130, 4131, 4124, 4122, 4127, 4123, 4128]) AS attribute_id,
           unnest([p_school_id, s_school_id, p_sched_days, p_pct, s_pct, p_absent_days,
                   s_absent_days]::DECIMAL(18, 6)[]) AS figure
    FROM reconciled
)
SELECT DISTINCT student_number, attribute_id::BIGINT AS attribute_id, figure,
       if(attribute_id IN (4130, 4131, 4124), 'star', 'overflow') AS problem
FROM cells
WHERE CASE WHEN attribute_id IN (4122, 4127) THEN round(figure, 4) NOT BETWEEN -0.9999 AND 9.9999
           WHEN attribute_id IN (4123, 4128) THEN abs(round(figure, 2)) > 9999.99
           ELSE figure NOT BETWEEN -99 AND 999 END"""

RESOLVE_ENTITIES = f"""
WITH {SUMMARY_CTES}, {PEOPLE_CTES}
SELECT student_number, attribute_id, value, person_id, owner_id
FROM summary_texts JOIN people USING (student_number) WHERE value IS NOT NULL"""

UNRESOLVED_STUDENTS = f"""
WITH {SUMMARY_CTES}, {PEOPLE_CTES},
counts AS (
    SELECT number AS student_number,
           (SELECT count(*) FROM person WHERE student_number = number) AS person_count,
           (SELECT count(*) FROM people WHERE student_number = number) AS usable_count,
           (SELECT count(*) FROM people
            WHERE student_number = number AND owner_id IS DISTINCT FROM person_id) AS foreign_count
    FROM (SELECT DISTINCT student_number AS number FROM reconciled) WHERE number IS NOT NULL
)
SELECT *, CASE WHEN person_count = 0 THEN 'unknown'
               WHEN usable_count = 0 THEN 'no_identity'
               WHEN foreign_count > 0 THEN 'foreign_identity'
               WHEN person_count > 1 THEN 'several_people' END AS problem
FROM counts WHERE problem IS NOT NULL"""

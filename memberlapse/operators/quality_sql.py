"""Reference SQL (DuckDB dialect) for the source key integrity report."""

from memberlapse.operators.quality import REFERENCES

SOURCE_REFERENCE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ct}.{cc}' AS child, '{pt}.{pc}' AS parent, COUNT(*) AS rows, "
    f"COUNT(*) FILTER (WHERE c.{cc} IS NULL) AS null_keys, "
    f"COUNT(*) FILTER (WHERE c.{cc} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {pt} p WHERE p.{pc} = c.{cc})) AS unmatched_keys FROM {ct} c"
    for ct, cc, pt, pc in REFERENCES)

"""Queries over the line-file table ``text_lines``: number parsing, statistics, radix, words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import lines as L
from tallyframe.operators import stats as S
from tallyframe.operators import words as W
from tallyframe.plans import reports as R
from tallyframe.runtime import new_run_folder
from tallyframe.sources.tables import scan_table

# The whitespace class of tallyframe.functions.text in RE2 syntax, for the DuckDB texts.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_DIGITS = r"[0-9](?:_?[0-9])*"
_DECIMAL = rf"[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
_INTEGER = rf"[+-]?{_DIGITS}"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "text_lines")


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return L.numeric_parse(L.files_of_kind(_lines(spark, root), L.NUMBER_PREFIX))


def _tokens(spark: SparkSession, root: str) -> DataFrame:
    return W.line_tokens(L.files_of_kind(_lines(spark, root), L.TEXT_PREFIX))


_PARSED_CTE = f"""
stripped AS (
  SELECT dataset, dataset_ord, line_no, raw,
         regexp_replace(raw, '^{_WS}+|{_WS}+$', '', 'g') AS s
  FROM text_lines WHERE starts_with(dataset, 'readings_')
),
cast_values AS (
  SELECT *, CASE WHEN regexp_full_match(s, '{_DECIMAL}')
                 THEN TRY_CAST(replace(s, '_', '') AS DOUBLE) END AS v
  FROM stripped
),
parsed AS (
  SELECT dataset, dataset_ord, line_no, raw,
         CASE WHEN isfinite(v) THEN v END AS value,
         coalesce(isfinite(v), false) AS is_valid
  FROM cast_values
)"""

NUMERIC_PARSE_SQL = f"""
WITH {_PARSED_CTE}
SELECT dataset, line_no, raw, value, is_valid FROM parsed
"""

_DESCRIBE_CTE = f"""{_PARSED_CTE},
moments AS (
  SELECT dataset, count(*) AS lines, count(value) AS valid_values,
         round_even(avg(value), 7) AS mean, median(value) AS median,
         round_even(stddev_pop(value), 7) AS stddev, round_even(var_samp(value), 4) AS variance
  FROM parsed GROUP BY dataset
),
counts AS (
  SELECT dataset, value, count(*) AS n, min(line_no) AS first_line
  FROM parsed WHERE is_valid GROUP BY dataset, value
),
modes AS (
  SELECT dataset, trunc(value) AS mode FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY n DESC, first_line) AS r FROM counts)
  WHERE r = 1
),
described AS (
  SELECT m.dataset, m.lines,
         CASE WHEN valid_values >= 2 THEN mean END AS mean,
         CASE WHEN valid_values >= 2 THEN median END AS median,
         CASE WHEN valid_values >= 2 THEN o.mode END AS mode,
         CASE WHEN valid_values >= 2 THEN stddev END AS stddev,
         CASE WHEN valid_values >= 2 THEN variance END AS variance
  FROM moments m LEFT JOIN modes o USING (dataset)
)"""

LINE_STATS_DESCRIBE_SQL = f"WITH {_DESCRIBE_CTE}\nSELECT * FROM described"
LINE_STATS_COUNT_SQL = f"WITH {_DESCRIBE_CTE}\nSELECT dataset, lines FROM described"
LINE_STATS_MEAN_SQL = f"WITH {_DESCRIBE_CTE}\nSELECT dataset, mean FROM described"
LINE_STATS_MEDIAN_SQL = f"WITH {_DESCRIBE_CTE}\nSELECT dataset, median FROM described"
LINE_STATS_MODE_SQL = f"WITH {_DESCRIBE_CTE}\nSELECT dataset, mode FROM described"
LINE_STATS_STDDEV_SQL = f"WITH {_DESCRIBE_CTE}\nSELECT dataset, stddev FROM described"
LINE_STATS_VARIANCE_SQL = f"WITH {_DESCRIBE_CTE}\nSELECT dataset, variance FROM described"


def numeric_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each line of the number files parsed to a double, bad lines kept and flagged."""
    return _parsed(spark, root).drop("dataset_ord")


def line_stats_count(spark: SparkSession, root: str) -> DataFrame:
    """Lines per number file, bad and blank lines included."""
    return S.stats_count(_parsed(spark, root))


def line_stats_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, median, mode, SD and variance of each number file in one row."""
    return S.stats_describe(_parsed(spark, root))


def line_stats_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the valid values of each number file, to seven decimals."""
    return S.stats_describe(_parsed(spark, root), measures=["mean"]).select("dataset", "mean")


def line_stats_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of the valid values of each number file."""
    return S.stats_describe(_parsed(spark, root), measures=["median"]).select("dataset", "median")


def line_stats_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent valid value of each number file, first seen on ties, truncated."""
    return S.stats_describe(_parsed(spark, root), measures=["mode"]).select("dataset", "mode")


def line_stats_stddev(spark: SparkSession, root: str) -> DataFrame:
    """Population standard deviation of each number file, to seven decimals."""
    return S.stats_describe(_parsed(spark, root), measures=["stddev"]).select("dataset", "stddev")


def line_stats_variance(spark: SparkSession, root: str) -> DataFrame:
    """Sample variance of each number file, to four decimals."""
    return S.stats_describe(_parsed(spark, root), measures=["variance"]).select("dataset", "variance")


def line_stats_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The statistics transposed: one row per statistic, one column per number file.

    The column order is the files' run order; the labels are a short list read first.
    """
    lines = L.files_of_kind(_lines(spark, root), L.NUMBER_PREFIX)
    labels = [r[0] for r in lines.select("dataset", "dataset_ord").distinct().orderBy("dataset_ord", "dataset").collect()]
    return S.stats_matrix(S.stats_describe(L.numeric_parse(lines)), labels)


def line_stats_approx_median(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median of each number file, for files too large for an exact median."""
    return S.approx_median(_parsed(spark, root))


RADIX_ENCODE_SQL = f"""
WITH stripped AS (
  SELECT dataset, dataset_ord, line_no, raw,
         regexp_replace(raw, '^{_WS}+|{_WS}+$', '', 'g') AS s
  FROM text_lines WHERE starts_with(dataset, 'integers_')
),
digits AS (
  SELECT *, regexp_full_match(s, '{_INTEGER}') AS ok,
         regexp_replace(replace(s, '_', ''), '^[+-]', '') AS d,
         starts_with(s, '-') AS neg
  FROM stripped
),
folded AS (
  SELECT *, CASE WHEN ok THEN list_reduce(
             list_transform(string_split(d, ''), lambda x: CAST(x AS BIGINT)),
             lambda acc, x: (acc * 10 + x) % 1099511627776) END AS mag
  FROM digits
),
signed AS (
  SELECT *, CASE WHEN neg THEN (1099511627776 - mag) % 1099511627776 ELSE mag END AS r FROM folded
)
SELECT dataset, line_no, raw,
       CASE WHEN ok THEN bin(r % 1024) END AS b0,
       CASE WHEN ok THEN upper(hex(r)) END AS h0
FROM signed
"""
RADIX_ENCODE_SQL = f"""
SELECT dataset, line_no, raw,
       coalesce(b0, '#VALUE!') AS bin, coalesce(h0, '#VALUE!') AS hex
FROM ({RADIX_ENCODE_SQL})
"""


def radix_encode(spark: SparkSession, root: str) -> DataFrame:
    """Binary and hexadecimal form of each integer line; '#VALUE!' for non-integers."""
    return L.radix_encode(L.files_of_kind(_lines(spark, root), L.INTEGER_PREFIX)).drop("dataset_ord")


_TOKENS_CTE = f"""
split_lines AS (
  SELECT dataset, line_no,
         list_filter(regexp_split_to_array(raw, '{_WS}+'), lambda x: x <> '') AS toks
  FROM text_lines WHERE starts_with(dataset, 'words_')
),
tokens AS (
  SELECT dataset, line_no, CAST(unnest(range(1, len(toks) + 1)) AS INTEGER) AS pos, unnest(toks) AS token
  FROM split_lines
),
freq AS (
  SELECT dataset, token AS word, count(*) AS n FROM tokens GROUP BY dataset, token
)"""

LINE_TOKENS_SQL = f"WITH {_TOKENS_CTE}\nSELECT dataset, line_no, pos, token FROM tokens"
WORD_FREQUENCIES_SQL = f"WITH {_TOKENS_CTE}\nSELECT dataset, word, n FROM freq"
WORD_TOTALS_SQL = f"""WITH {_TOKENS_CTE}
SELECT dataset, word, n, false AS is_total FROM freq
UNION ALL
SELECT dataset, NULL AS word, CAST(sum(len(toks)) AS BIGINT) AS n, true AS is_total
FROM split_lines GROUP BY dataset
"""
WORD_COUNT_MERGE_SQL = f"""WITH {_TOKENS_CTE}
SELECT word, CAST(sum(n) AS BIGINT) AS n, count(*) AS files FROM freq GROUP BY word
"""
WORDS_FIRST_SEEN_SQL = f"""WITH {_TOKENS_CTE},
firsts AS (
  SELECT dataset, token AS word, arg_min(line_no, (line_no, pos)) AS first_line,
         arg_min(pos, (line_no, pos)) AS first_pos, count(*) AS n
  FROM tokens GROUP BY dataset, token
)
SELECT dataset, word, first_line, first_pos, n,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY first_line, first_pos) AS INTEGER) AS rank
FROM firsts
"""
WORDS_BY_FREQUENCY_SQL = f"""WITH {_TOKENS_CTE}
SELECT dataset, word, n,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY n DESC, word) AS INTEGER) AS rank
FROM freq
"""


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every word of the text files with its line and 1-based position."""
    return _tokens(spark, root)


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """How often each word occurs in each text file."""
    return W.word_frequencies(_tokens(spark, root))


def word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Word frequencies of each text file plus a grand-total row per file."""
    lines = L.files_of_kind(_lines(spark, root), L.TEXT_PREFIX)
    return W.word_totals(lines, W.word_frequencies(W.line_tokens(lines)))


def word_count_merge(spark: SparkSession, root: str) -> DataFrame:
    """Word frequency tables of all text files added together into one table."""
    return W.word_count_merge(W.word_frequencies(_tokens(spark, root)))


def words_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Words of each text file in the order they first appear."""
    return W.words_first_seen(_tokens(spark, root))


def words_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Words of each text file ranked by falling frequency."""
    return W.words_by_frequency(W.word_frequencies(_tokens(spark, root)))


def word_distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct words per text file, and the exact token count."""
    return W.word_distinct_approx(L.files_of_kind(_lines(spark, root), L.TEXT_PREFIX))


STATISTICS_REPORT_JOB_SQL = LINE_STATS_DESCRIBE_SQL
WORD_COUNT_REPORT_JOB_SQL = WORD_TOTALS_SQL
RADIX_REPORT_JOB_SQL = RADIX_ENCODE_SQL.replace("SELECT dataset, line_no, raw,", "SELECT dataset, dataset_ord, line_no, raw,")


def statistics_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The statistics job: describe every number file and write the matrix report."""
    return R.statistics_report_job(_lines(spark, root), new_run_folder(spark, "statistics_report"))


def word_count_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The word count job: count words per text file and write them with a total per file."""
    return R.word_count_report_job(_lines(spark, root), new_run_folder(spark, "word_count_report"))


def radix_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The number conversion job: write every integer line's binary and hexadecimal form."""
    return R.radix_report_job(_lines(spark, root), new_run_folder(spark, "radix_report"))


LINE_FILE_QUALITY_SQL = f"""
WITH judged AS (
  SELECT dataset,
         CASE WHEN starts_with(dataset, 'readings_') THEN 'number' ELSE 'integer' END AS kind,
         regexp_replace(raw, '^{_WS}+|{_WS}+$', '', 'g') AS s
  FROM text_lines WHERE starts_with(dataset, 'readings_') OR starts_with(dataset, 'integers_')
),
flagged AS (
  SELECT dataset, kind, s = '' AS blank,
         CASE WHEN kind = 'number'
              THEN coalesce(regexp_full_match(s, '{_DECIMAL}') AND isfinite(TRY_CAST(replace(s, '_', '') AS DOUBLE)), false)
              ELSE regexp_full_match(s, '{_INTEGER}') END AS valid
  FROM judged
)
SELECT dataset, kind, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank,
       count(*) FILTER (WHERE valid) AS valid,
       count(*) - count(*) FILTER (WHERE blank) - count(*) FILTER (WHERE valid) AS bad
FROM flagged GROUP BY dataset, kind
"""


def line_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Lines, blank lines, valid values and bad lines of each number and integer file."""
    return L.line_file_quality(_lines(spark, root))


LINE_FILE_DRIFT_SQL = f"""
WITH {_PARSED_CTE},
files AS (SELECT dataset, count(value) AS valid FROM parsed GROUP BY dataset),
points AS (SELECT DISTINCT value AS x FROM parsed WHERE is_valid),
shares AS (
  SELECT f.dataset, x, count(*) FILTER (WHERE p.dataset = f.dataset AND value <= x) / any_value(f.valid) AS own,
         count(*) FILTER (WHERE p.dataset <> f.dataset AND value <= x) / nullif(count(*) FILTER (WHERE p.dataset <> f.dataset), 0) AS other
  FROM files f, points, parsed p WHERE is_valid AND f.valid > 0 GROUP BY f.dataset, x
)
SELECT f.dataset, f.valid, max(abs(own - other)) AS distance FROM files f LEFT JOIN shares USING (dataset) GROUP BY ALL
"""


def line_file_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the values of each number file are spread differently from those of all others."""
    return S.distribution_distance(_parsed(spark, root))

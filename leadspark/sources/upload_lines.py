"""Parsing of raw uploaded CSV text lines into cells.

``upload_lines`` holds one row per physical line (file_id, line_no, line);
line 0 of a file is its header. Parsing is expression-only: fields are
extracted with one regular expression (comma separator, double-quote
quoting with doubled quotes inside), so the work stays in the JVM and is
split across tasks by line, not by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field: quoted ("..." with "" escapes) or unquoted up to a comma.
# Each field starts at the line start or right after a comma. Possessive runs
# keep the matcher from recursing, so fields may be of any length.
FIELD_PATTERN = '(?:^|(?<=,))("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
WHITE_SPACE = " \t\r\n\x0b\x0c"


def strip(c) -> Column:
    """Text without white space of any kind at its ends."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def csv_fields(line) -> Column:
    """array<string> of CSV fields, quotes removed and "" unescaped."""
    x = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(x, F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def normalise_header(c) -> Column:
    """Lower-case, trim, quotes to spaces, spaces and '/' to '_'."""
    x = strip(F.lower(F.col(c) if isinstance(c, str) else c))
    x = F.replace(x, F.lit('"'), F.lit(" "))
    return F.regexp_replace(x, "[ /]", "_")


def header_positions(lines: DataFrame) -> DataFrame:
    """(file_id, position, raw_name, column_name, kept) for every header field."""
    h = lines.filter(F.col("line_no") == 0).select("file_id", F.posexplode(csv_fields("line")).alias("position", "raw_name"))
    h = h.withColumn("column_name", normalise_header("raw_name"))
    first = h.groupBy("file_id", "column_name").agg(F.min("position").alias("_first"))
    return (h.join(first, ["file_id", "column_name"])
            .select("file_id", F.col("position").cast("int"), "raw_name", "column_name",
                    (F.col("position") == F.col("_first")).alias("kept")))


def with_header(rows: DataFrame, header) -> DataFrame:
    """Adds the raw fields (``hdr``) of a header line, their normalised ``names``
    and whether each is the first of its name (``kept``)."""
    return rows.withColumn("hdr", csv_fields(header)) \
        .withColumn("names", F.transform("hdr", lambda f: normalise_header(f))) \
        .withColumn("kept", F.transform("names", lambda n, i: F.array_position("names", n) == i + 1))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: raw header fields, normalised names and kept flags."""
    return with_header(lines.filter(F.col("line_no") == 0), "line").select("file_id", "hdr", "names", "kept")


def rejection(first_no) -> Column:
    """Why a line with ``fields`` is rejected under the header ``hdr`` (null = kept).

    Reasons, first match wins: no_header, field_count, empty, header_repeat,
    duplicate (same text at ``first_no``, a smaller line_no of the file).
    """
    empty = F.forall("fields", lambda f: strip(f) == "")
    header_repeat = F.forall(F.arrays_zip("fields", "hdr"), lambda z: z["fields"] == z["hdr"])
    return (F.when(F.col("hdr").isNull(), "no_header")
            .when(F.size("fields") != F.size("hdr"), "field_count")
            .when(empty, "empty")
            .when(header_repeat, "header_repeat")
            .when(F.col(first_no) < F.col("line_no"), "duplicate"))


def line_cells() -> Column:
    """array<struct<column_name, value>> of a line's counted columns, values
    trimmed, '' -> null."""
    counted = F.filter(F.arrays_zip(F.col("names").alias("n"), F.col("fields").alias("v"), F.col("kept").alias("k")),
                       lambda z: z["k"])
    return F.transform(counted, lambda z: F.struct(
        z["n"].alias("column_name"), F.when(strip(z["v"]) != "", strip(z["v"])).alias("value")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its fields and rejection reason (null = kept).

    The smallest line_no of a text is a grouped min over (file_id, line),
    joined back.
    """
    data = lines.filter(F.col("line_no") > 0)
    first_seen = lines.groupBy("file_id", "line").agg(F.min("line_no").alias("_first_no"))
    d = data.join(first_seen, ["file_id", "line"], "left")
    d = d.join(headers(lines), "file_id", "left").withColumn("fields", csv_fields("line"))
    return d.withColumn("reason", rejection("_first_no"))


def quarantine(lines: DataFrame) -> DataFrame:
    """(file_id, line_no, reason) of every rejected data line."""
    return classify_lines(lines).filter(F.col("reason").isNotNull()).select("file_id", "line_no", "reason")


def parse_cells(lines: DataFrame) -> DataFrame:
    """One row per kept data line and counted header column:
    (file_id, line_no, column_name, value) with values trimmed, '' -> null."""
    kept = classify_lines(lines).filter(F.col("reason").isNull())
    return kept.select("file_id", "line_no", F.inline(line_cells()))


def column_valid_data(lines: DataFrame) -> DataFrame:
    """Per file and header column: whether any kept line has a usable value."""
    cells = parse_cells(lines)
    valid = F.col("value").isNotNull() & (F.lower(F.col("value")) != "nan")
    counts = cells.groupBy("file_id", "column_name").agg(F.count(F.when(valid, 1)).alias("valid_count"))
    cols = header_positions(lines).filter("kept").select("file_id", "column_name")
    j = cols.join(counts, ["file_id", "column_name"], "left")
    n = F.coalesce(F.col("valid_count"), F.lit(0)).cast("bigint")
    return j.select("file_id", "column_name", (n > 0).alias("has_valid"), n.alias("valid_count"))


def file_preview(lines: DataFrame, n: int = 4) -> DataFrame:
    """Header plus the first ``n`` data lines of every file (top-k per file,
    evaluated with a partial limit before the shuffle)."""
    from pyspark.sql import Window
    w = Window.partitionBy("file_id").orderBy("line_no")
    data = lines.filter(F.col("line_no") > 0).withColumn("_r", F.row_number().over(w)) \
        .filter(F.col("_r") <= n).drop("_r")
    return lines.filter(F.col("line_no") == 0).unionByName(data).select("file_id", "line_no", "line")

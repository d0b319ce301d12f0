"""Column expressions that split, type and normalise landed text records.

Everything here is built from Spark's own functions, so decoding stays inside
whole-stage generated code and runs wherever the rows are; no Python runs per row.

Two record dialects occur:

* **Customer deliveries** are CSV: a field wrapped in double quotes may hold commas and
  loses its quotes, an empty field is null, and a record is well formed only with exactly
  five fields whose numeric fields parse within range. This is the rule of a
  malformed-dropping typed CSV read, applied to every column at once so that the kept
  set never depends on which columns a later step selects.
* **Transaction batches** follow delimited-text-table rules: split on every comma,
  quotes are ordinary characters, ``\\N`` is null, an empty field stays an empty string,
  and a bad number becomes null instead of rejecting the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall import schemas

# Applied to the record with a comma put in front, so that every field is matched
# together with the comma before it and no match is empty: a field is a double-quoted
# run (which may hold commas) plus anything up to the next comma, or any run of
# characters without a comma.
CSV_FIELD_PATTERN = r',("[^"]*"[^,]*|[^,]*)'
# An integer as a typed CSV read accepts it: optional sign, digits, nothing else.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# A decimal number as a typed CSV read accepts it, without surrounding spaces.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer cell of a delimited text table: its integer part is kept, which is 0 in ".5".
TEXT_INTEGER = r"^([+-]?[0-9]+)\.?[0-9]*\z"
TEXT_FRACTION = r"^[+-]?\.[0-9]+\z"
# A decimal number cell, surrounding spaces allowed.
TEXT_DECIMAL = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# Characters removed from both ends of strings by normalisation: space, tab, CR.
TRIMMED = " \t\r"
TEXT_NULL = "\\N"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    c = col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def is_blank_record(line: Column | str) -> Column:
    """True for a line that is empty once one trailing carriage return is removed."""
    return strip_one_cr(line) == ""


def csv_fields(record: Column | str, sep: str = ",") -> Column:
    """Quote-aware fields of a CSV record, quotes still attached."""
    if len(sep) != 1 or sep == '"':
        raise ValueError("the separator must be one character other than a double quote")
    pattern = CSV_FIELD_PATTERN if sep == "," else \
        CSV_FIELD_PATTERN.replace(",", "\\x{%x}" % ord(sep))
    return F.regexp_extract_all(F.concat(F.lit(sep), col(record)), F.lit(pattern), 1)


def unquote_or_null(field: Column) -> Column:
    """Remove wrapping double quotes; an empty field is null."""
    v = F.when((F.length(field) >= 2) & field.startswith('"') & field.endswith('"'),
               field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def _valid_integer(field: Column, sql_type: str) -> Column:
    return field.isNull() | (field.rlike(PLAIN_INTEGER) & field.try_cast(sql_type).isNotNull())


def _plain_number_check(field: Column, dtype: T.DataType) -> Column | None:
    """The well-formedness test of one typed CSV field, or None for strings."""
    if isinstance(dtype, T.StringType):
        return None
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return _valid_integer(field, dtype.simpleString())
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return field.isNull() | (field.rlike(PLAIN_DECIMAL)
                                 & field.try_cast(dtype.simpleString()).isNotNull())
    return field.isNull() | field.try_cast(dtype.simpleString()).isNotNull()


def decode_csv_lines(df: DataFrame, line: str, schema: T.StructType,
                     keep: list[str] | None = None, sep: str = ",",
                     reasons: dict[str, str] | None = None) -> DataFrame:
    """Decode headerless CSV lines into ``schema`` by position, in staged projections:
    each record is split once, its fields unquoted once, and the checks and types read
    those columns.

    Adds ``blank`` (empty line, neither kept nor rejected), ``field_count``, ``reason``
    (null when well formed; else ``field_count`` for a wrong number of fields, or the
    label of the first numeric field that does not parse within its type, by default
    ``bad_<name>``) and the typed columns, set only for well-formed records.
    """
    keep = [c for c in (df.columns if keep is None else keep) if c != "_rec"]
    reasons = reasons or {}
    n = len(schema.fields)
    s1 = df.select(*keep, strip_one_cr(line).alias("_rec"))
    s2 = s1.select(*keep, (F.col("_rec") == "").alias("blank"),
                   csv_fields("_rec", sep).alias("_raw"))
    s3 = s2.select(*keep, "blank", F.size("_raw").cast("int").alias("field_count"),
                   F.transform("_raw", unquote_or_null).alias("_v"))
    s4 = s3.select(*keep, "blank", "field_count",
                   *[F.get(F.col("_v"), i).alias(f"_f{i}") for i in range(n)])
    reason = F.when(F.col("field_count") != n, F.lit("field_count"))
    for i, fld in enumerate(schema.fields):
        check = _plain_number_check(F.col(f"_f{i}"), fld.dataType)
        if check is not None:
            reason = reason.when(~check, F.lit(reasons.get(fld.name, f"bad_{fld.name}")))
    s5 = s4.select(*keep, "blank", "field_count",
                   F.when(~F.col("blank"), reason).alias("reason"),
                   *[f"_f{i}" for i in range(n)])
    ok = ~F.col("blank") & F.col("reason").isNull()
    typed = []
    for i, fld in enumerate(schema.fields):
        v = F.col(f"_f{i}")
        if not isinstance(fld.dataType, T.StringType):
            v = v.try_cast(fld.dataType.simpleString())
        typed.append(F.when(ok, v).alias(fld.name))
    return s5.select(*keep, "blank", "field_count", "reason", *typed)


def decode_customer_lines(df: DataFrame, line: str = "line",
                          keep: list[str] | None = None) -> DataFrame:
    """Customer lines decoded into the declared customer record (see
    ``decode_csv_lines``); a bad age is reported as ``bad_age``."""
    return decode_csv_lines(df, line, schemas.CUSTOMER, keep,
                            reasons={"id": "bad_id", "custage": "bad_age"})


def emit_where(df: DataFrame, cond: Column, keep: list[str], fields: list[str]) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, with ``keep`` and ``fields``.

    The rows pass through a generator instead of a filter: the optimiser pushes filters
    below projections by substituting their expressions, which would evaluate an
    expensive decode once for the filter and again for the output."""
    rec = F.struct(*[F.col(c) for c in fields])
    g = df.select(*keep, F.explode(F.when(cond, F.array(rec))).alias("_e"))
    return g.select(*keep, *[F.col(f"_e.{c}").alias(c) for c in fields])


def raw_customer_fields(line: Column | str) -> list[Column]:
    """The first five quote-aware fields as strings (``_c0`` ... ``_c4``), padded with
    null and cut after the fifth, as an untyped CSV read gives them."""
    values = F.transform(csv_fields(strip_one_cr(line)), unquote_or_null)
    return [F.get(values, i).alias(f"_c{i}") for i in range(5)]


def split_raw_customers(df: DataFrame, line: str, keep: list[str], width: int = 5,
                        sep: str = ",") -> DataFrame:
    """Non-blank lines split untyped into ``_c0`` ... ``_c<width-1>``, the split done
    once; missing fields are null and fields past the width are dropped."""
    s1 = df.select(*keep, strip_one_cr(line).alias("_rec")).where(F.col("_rec") != "")
    s2 = s1.select(*keep, F.transform(csv_fields("_rec", sep), unquote_or_null).alias("_v"))
    return s2.select(*keep, *[F.get(F.col("_v"), i).alias(f"_c{i}") for i in range(width)])


def _text_cell(parts: Column, i: int) -> Column:
    v = F.get(parts, i)
    return F.when(v == TEXT_NULL, F.lit(None).cast("string")).otherwise(v)


def decode_text_table(df: DataFrame, line: str, schema: T.StructType,
                      keep: list[str] | None = None, sep: str = ",") -> DataFrame:
    """Add the columns of ``schema`` decoded from delimited text lines by text-table
    rules, in staged projections so each line is split once: split on every ``sep``,
    ``\\N`` is null, integers keep the integer part of a plain number, decimals allow
    surrounding spaces, a cell that does not parse is null, strings stay verbatim.

    An empty line splits into one empty field, which no typed column accepts, so with a
    typed first column it gives a row of nulls.
    """
    keep = [c for c in df.columns if c != line] if keep is None else list(keep)
    parts = df.select(*keep, F.split(F.col(line), _split_pattern(sep), -1).alias("_p"))
    return type_text_cells(parts, "_p", schema, keep)


def type_text_cells(df: DataFrame, cells: str, schema: T.StructType, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and those of ``schema``, typed by text-table rules from an array of
    ``cells``."""
    s2 = df.select(*keep, *[_text_cell(F.col(cells), i).alias(f"_t{i}") for i in range(len(schema.fields))])
    typed = []
    for i, fld in enumerate(schema.fields):
        v = F.col(f"_t{i}")
        t = fld.dataType
        if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            whole = F.when(v.rlike(TEXT_FRACTION), "0").otherwise(F.regexp_extract(v, TEXT_INTEGER, 1))
            v = F.nullif(whole, F.lit("")).try_cast(t.simpleString())
        elif isinstance(t, (T.FloatType, T.DoubleType, T.DecimalType)):
            v = F.when(v.rlike(TEXT_DECIMAL), F.trim(v)).try_cast(t.simpleString())
        elif not isinstance(t, T.StringType):
            v = v.try_cast(t.simpleString())
        elif i == 0:
            v = F.nullif(v, F.lit(""))
        typed.append(v.cast(t).alias(fld.name))
    return s2.select(*keep, *typed)


def _split_pattern(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError("the separator must be one character")
    return sep if sep.isalnum() or sep in ",; \t" else "\\Q" + sep + "\\E"


def decode_transactions(df: DataFrame, line: str = "line", keep: list[str] | None = None,
                        sep: str = ",") -> DataFrame:
    """Add the nine typed transaction columns (see ``decode_text_table``)."""
    return decode_text_table(df, line, schemas.TRANSACTION, keep, sep)


def case_folded(c: Column | str) -> Column:
    """Text in which letters that differ only by case are equal: full Unicode case folding, up to
    the choice of the letter that stands for its class. Accents stay.

    Upper and then lower case unites what one of them alone keeps apart, such as ß and SS. Three
    letters need care: upper-casing leaves a capital ß and takes the dotless i for an i, and
    lower-casing gives sigma another form at the end of a word."""
    dotless = "\ue000"
    kept = F.translate(col(c), "ıẞ", dotless + "ß")
    # What stands between the two also keeps the optimiser from taking upper case for needless.
    lower = F.lower(F.replace(F.upper(kept), F.lit(dotless), F.lit("ı")))
    return F.replace(lower, F.lit("ς"), F.lit("σ"))


def normalized(c: Column | str) -> Column:
    """Trim spaces, tabs and carriage returns from both ends; empty becomes null."""
    v = F.call_function("btrim", col(c), F.lit(TRIMMED))
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def transaction_date(txndate: Column | str) -> Column:
    """A transaction date written ``MM-dd-yyyy`` or else ``yyyy-MM-dd``; null if neither
    layout matches or the date does not exist."""
    s = col(txndate)
    us = F.when(s.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"), F.try_to_date(s, "MM-dd-yyyy"))
    iso = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(s, "yyyy-MM-dd"))
    return F.coalesce(us, iso)


def date_format_kind(txndate: Column | str) -> Column:
    """Which layout a raw transaction date string has: null, empty, MM-dd-yyyy,
    yyyy-MM-dd (each only for real calendar dates) or other."""
    s = col(txndate)
    us = F.when(s.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"), F.try_to_date(s, "MM-dd-yyyy"))
    iso = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(s, "yyyy-MM-dd"))
    kind = (F.when(s.isNull(), F.lit("null"))
            .when(s == "", F.lit("empty"))
            .when(us.isNotNull(), F.lit("MM-dd-yyyy"))
            .when(iso.isNotNull(), F.lit("yyyy-MM-dd"))
            .otherwise(F.lit("other")))
    return F.struct(kind.alias("format"), F.coalesce(us, iso).alias("date"))


def daily_file_date(name: Column | str, prefix: str = "custs_") -> Column:
    """The date a daily file name ``<prefix>MMddyy`` stands for (year 2000 + yy), or
    null when the name has another form or names no real date."""
    n = col(name)
    digits = F.regexp_extract(n, "^" + prefix + r"([0-9]{6})$", 1)
    return F.when(digits != "", F.try_to_date(
        F.concat(F.substring(digits, 1, 4), F.lit("20"), F.substring(digits, 5, 2)),
        "MMddyyyy"))


def plain_double_text(c: Column | str) -> Column:
    """A double as its shortest round-tripping decimal, never in exponent form."""
    s = col(c).cast("string")
    form = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z"
    sign, whole, fraction, power = (F.regexp_extract(s, form, i) for i in range(1, 5))
    digits = F.concat(whole, F.when(fraction == "0", "").otherwise(fraction))
    exponent = F.when(power != "", power.cast("int"))
    padded = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), F.lit("0"))
    rest = F.substring(padded, exponent + 2, F.length(padded))
    large = F.concat(F.substring(padded, F.lit(1), exponent + 1), F.lit("."),
                     F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(exponent.isNull(), s).otherwise(
        F.concat(sign, F.when(exponent >= 0, large).otherwise(small)))


def history_text(cols: dict[str, Column] | None = None) -> Column:
    """One history row rendered as delimited text: comma separated, ``\\N`` for null."""
    cells = []
    for f in schemas.TRANSACTION.fields:
        c = F.col(f.name) if cols is None else cols[f.name]
        if f.name == "amount":
            c = plain_double_text(c)
        else:
            c = c.cast("string")
        cells.append(F.coalesce(c, F.lit(TEXT_NULL)))
    return F.concat_ws(",", *cells)

"""Delimited text: parsing lines against a declared schema, and reading CSV files.

Parsing happens in JVM expressions (regex split, ``try_cast``), so it stays inside
whole-stage code generation and never calls Python per row. A record is validated as
a whole, so whether it is kept does not depend on which columns a later query reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructType)

# a field after its comma: quoted from end to end, or anything up to the next comma
_FIELD = r',(\s*+"[^"]*+(?:""[^"]*+)*+"\s*+(?=,|\z)|[^,]*+)'
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def unquote(field: Column) -> Column:
    """Strip one pair of enclosing double quotes and undouble inner quotes."""
    inner = F.regexp_extract(field, r'^\s*"(.*)"\s*$', 1)
    quoted = field.rlike(r'^\s*".*"\s*$')
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def csv_fields(line: Column, quoted: bool = True, sep: str = ",") -> Column:
    """Split one record into an array of raw field texts; trailing empty fields are kept.

    With ``quoted``, commas inside double-quoted fields do not split; the fields keep
    their quotes until read with :func:`csv_field`. A quote inside an unquoted field is
    an ordinary character.
    """
    if quoted and sep == ",":
        return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    return F.split(line, _escape(sep), -1)


def csv_field(fields: Column, i: int, quoted: bool = True) -> Column:
    """Field ``i`` (0-based) of :func:`csv_fields`, unquoted; null when missing."""
    raw = F.get(fields, i)
    return unquote(raw) if quoted else raw


def plain_fields(line: Column, sep: str = ",") -> Column:
    """Split on a separator with no quoting."""
    return F.split(line, _escape(sep), -1)


def java_split(line: Column, sep: str = ",") -> Column:
    """Split the way ``String.split`` does: trailing empty fields are dropped.

    Stripping trailing separators first gives the same fields without any lambda, so the
    expression stays eligible for code generation and common-subexpression elimination.
    (A line made only of separators gives one empty field instead of none; both have
    fewer fields than any record.)
    """
    esc = _escape(sep)
    return F.split(F.regexp_replace(line, f"(?:{esc})+$", ""), esc, -1)


def _escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


def whole_number(text: Column, dtype: str = "int") -> Column:
    """The text as a whole number of ``dtype`` when it is one and fits, else null."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(dtype))


def decimal_number(text: Column) -> Column:
    """The text as a double when it is a plain decimal (sign, digits, fraction), else null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def typed_field(text: Column, dtype, trim: bool) -> Column:
    t = F.trim(text) if trim else text
    if isinstance(dtype, IntegerType):
        return whole_number(t, "int")
    if isinstance(dtype, LongType):
        return whole_number(t, "bigint")
    if isinstance(dtype, DoubleType):
        return decimal_number(t)
    if isinstance(dtype, StringType):
        return t
    return t.try_cast(dtype)


def parse_delimited(lines: DataFrame, line_col: str, schema: StructType, *,
                    sep: str = ",", quoted: bool = True, trim: bool = True,
                    required: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse a column of lines into the declared ``schema``.

    Adds ``valid``: the line has exactly as many fields as the schema, every typed field
    parsed, and every ``required`` string field is non-empty. Columns in ``keep`` are
    carried over from the input.
    """
    fields = csv_fields(F.col(line_col), quoted, sep) if quoted else plain_fields(F.col(line_col), sep)
    staged = lines.select(*keep, F.col(line_col).alias("_line"), fields.alias("_f"))
    n = len(schema.fields)
    cols, checks = [], [F.size("_f") == n]
    for i, field in enumerate(schema.fields):
        raw = csv_field(F.col("_f"), i, quoted and sep == ",")
        value = typed_field(raw, field.dataType, trim)
        cols.append(value.alias(field.name))
        if not isinstance(field.dataType, StringType):
            checks.append(value.isNotNull())
        elif field.name in required:
            checks.append(F.coalesce(F.length(value) > 0, F.lit(False)))
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & F.coalesce(c, F.lit(False))
    return staged.select(*keep, "_line", *cols, valid.alias("valid"))


def read_csv(spark: SparkSession, path: str, schema: StructType, *,
             sep: str = ",", lenient: bool = False) -> DataFrame:
    """Headerless CSV files with a declared schema.

    Strict mode fails on the first bad record. Lenient mode reads the files as text and
    drops every record that does not parse as a whole.
    """
    if not lenient:
        return spark.read.schema(schema).option("sep", sep).option("mode", "FAILFAST").csv(path)
    lines = spark.read.text(path)
    parsed = parse_delimited(lines, "value", schema, sep=sep, quoted=sep == ",", trim=False)
    return parsed.filter("valid").select(*[f.name for f in schema.fields])

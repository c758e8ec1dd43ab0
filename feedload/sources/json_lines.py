"""JSON records from landed text lines, with schema inference as an aggregate.

A line holding one JSON object is one record (anything after the first
object is ignored); a line holding an array of objects gives one record per
element; a blank line gives none; any other line is one *corrupt* record
whose ``_corrupt_record`` is the line itself. This is the record model of
Spark's JSON reader, applied to a DataFrame of lines so that each record
keeps its ``file_id``, ``line_id`` and position.

Schema inference runs as ``schema_of_variant_agg`` over the parsed records,
grouped by file or by target table: a distributed, partially aggregated
pass instead of a driver-side scan. The merged variant schema is then
turned into the type the JSON reader would infer: integers ``bigint``,
fractions (or integers mixed with fractions) ``double``, any other mix
``string``, always-null ``string``, empty arrays ``array<string>``, objects
``struct`` with fields sorted by name and always-empty objects dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# A number token whose fraction digits are all zeros (12.0, -3.000), as a member or element value.
WHOLE_FRACTION_PATTERN = r"(?<lead>[:\[,]\s*-?\d+\.\d*?)0+(?=\s*[,\]}])"

_SHAPE_BLANK, _SHAPE_OBJECT, _SHAPE_ARRAY, _SHAPE_CORRUPT = "blank", "object", "array", "corrupt"


class CaseConflictError(ValueError):
    """Two keys at one level differ only in case, so the batch cannot be read."""


def _first_char(body: Column) -> Column:
    return F.regexp_extract(body, r"^\s*(\S)", 1)


def inference_text(body: Column) -> Column:
    """The line text as seen by type inference.

    The variant parser keeps ``12.0`` as an integral decimal, while the JSON
    reader types any number written with a fraction as ``double``. Ending
    an all-zero fraction with a 1 keeps the number's kind and changes
    nothing else that inference looks at (inside strings it only changes
    digits, and the value stays a string). Data is always parsed from the
    original text.
    """
    return F.regexp_replace(body, WHOLE_FRACTION_PATTERN, "${lead}1")


def _object(text: Column) -> Column:
    """The variant of a JSON object's text; of members that repeat a key the last counts.

    The variant parser rejects repeated keys, so such objects are put
    together from their members. Null if the text is no object, or if an
    object further in repeats a key.
    """
    members = F.map_entries(F.from_json(text, "map<string,variant>"))
    last = F.filter(members, lambda m, i: ~F.exists(F.slice(members, i + 2, F.size(members)), lambda later: later.key == m.key))
    return F.coalesce(F.from_json(text, "variant"), F.to_variant_object(F.map_from_entries(last)))


def _elements(body: Column) -> Column:
    """The texts of an array's elements, numbers as written."""
    return F.from_json(body, "array<string>")


def classify_lines(lines: DataFrame, body: str = "body", for_types: bool = True) -> DataFrame:
    """Add the parsed variant ``_v`` and the line shape ``_shape``.

    With ``for_types`` the variant is parsed from ``inference_text`` so its
    number types follow the JSON reader; shapes and validity are the same
    either way. Lines whose objects repeat a key are valid; ``_v`` is null for
    those that ``_object`` cannot put together, and for such arrays.
    """
    b = F.col(body)
    text = inference_text(b) if for_types else b
    v = F.when(_first_char(b) == "{", _object(text)).otherwise(F.from_json(text, "variant"))
    elems = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    all_objects = F.forall(elems, lambda x: F.startswith(F.schema_of_variant(x), F.lit("OBJECT")))
    first = _first_char(b)
    repeats_keys = F.col("_v").isNull() & (
        ((first == "{") & F.from_json(b, "map<string,string>").isNotNull())
        | ((first == "[") & F.forall(F.from_json(b, "array<map<string,string>>"), lambda x: x.isNotNull()))
    )
    shape = (
        F.when(first == "", F.lit(_SHAPE_BLANK))
        .when(repeats_keys, F.when(first == "{", F.lit(_SHAPE_OBJECT)).otherwise(F.lit(_SHAPE_ARRAY)))
        .when(F.col("_v").isNull(), F.lit(_SHAPE_CORRUPT))
        .when(first == "{", F.lit(_SHAPE_OBJECT))
        .when((first == "[") & F.coalesce(all_objects, F.lit(False)), F.lit(_SHAPE_ARRAY))
        .otherwise(F.lit(_SHAPE_CORRUPT))
    )
    return lines.withColumn("_v", v).withColumn("_shape", shape)


def variant_records(lines: DataFrame, keys: list[str], body: str = "body", for_types: bool = True) -> DataFrame:
    """One row per record: keys, ``pos``, ``corrupt`` and the record as a variant ``rec``.

    Corrupt lines give one record with a null ``rec``; blank lines give none.
    """
    c = classify_lines(lines.select(*keys, body), body, for_types)
    text = inference_text(F.col(body)) if for_types else F.col(body)
    array = F.coalesce(F.try_variant_get(F.col("_v"), "$", "array<variant>"), F.transform(_elements(text), _object))
    elems = (
        F.when(F.col("_shape") == _SHAPE_OBJECT, F.array(F.col("_v")))
        .when(F.col("_shape") == _SHAPE_ARRAY, array)
        .when(F.col("_shape") == _SHAPE_CORRUPT, F.array(F.lit(None).cast("variant")))
    )
    return c.select(
        *keys,
        (F.col("_shape") == _SHAPE_CORRUPT).alias("corrupt"),
        F.posexplode(elems).alias("pos", "rec"),
    ).select(*keys, "pos", "corrupt", "rec")


def record_frame(lines: DataFrame, keys: list[str], body: str = "body") -> DataFrame:
    """Records of JSON lines: keys, ``pos``, ``corrupt`` and ``corrupt_record`` (the line, if corrupt)."""
    c = classify_lines(lines.select(*keys, body), body, for_types=False)
    n = (
        F.when(F.col("_shape") == _SHAPE_OBJECT, F.lit(1))
        .when(F.col("_shape") == _SHAPE_ARRAY, F.array_size(_elements(F.col(body))))
        .when(F.col("_shape") == _SHAPE_CORRUPT, F.lit(1))
        .otherwise(F.lit(0))
    )
    return c.select(
        *keys,
        F.explode(F.sequence(F.lit(0), n - 1)).alias("pos"),
        (F.col("_shape") == _SHAPE_CORRUPT).alias("corrupt"),
        F.when(F.col("_shape") == _SHAPE_CORRUPT, F.col(body)).alias("corrupt_record"),
    ).where(n > 0)


def infer_schemas(records: DataFrame, by: list[str]) -> DataFrame:
    """Per group: merged variant schema of good records, record and corrupt counts."""
    good = F.when(~F.col("corrupt"), F.col("rec"))
    return records.groupBy(*by).agg(
        F.schema_of_variant_agg(good).alias("variant_schema"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("corrupt").cast("long")).alias("corrupt_records"),
    )


# -- variant schema strings to reader types ---------------------------------


def _ddl_from_variant_schema(s: str) -> str:
    """Rewrite OBJECT<...> as STRUCT<...> outside back-quoted names."""
    out, i, n = [], 0, len(s)
    while i < n:
        ch = s[i]
        if ch == "`":
            j = i + 1
            while j < n:
                if s[j] == "`":
                    if j + 1 < n and s[j + 1] == "`":
                        j += 2
                        continue
                    break
                j += 1
            out.append(s[i : j + 1])
            i = j + 1
        elif s.startswith("OBJECT<", i):
            out.append("STRUCT<")
            i += len("OBJECT<")
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def parse_variant_schema(s: str | None) -> T.DataType | None:
    """The Spark type a variant schema string denotes (before reader canonicalization)."""
    if s is None or s in ("NULL", ""):
        return None
    return T.DataType.fromDDL(_ddl_from_variant_schema(s))


def _utf16_key(name: str) -> bytes:
    return name.encode("utf-16-be")


def _canonical(dt: T.DataType) -> T.DataType | None:
    if isinstance(dt, (T.NullType, T.VariantType)):
        return T.StringType()
    if isinstance(dt, T.DecimalType):
        return T.DoubleType() if dt.scale > 0 else dt
    if isinstance(dt, (T.FloatType,)):
        return T.DoubleType()
    if isinstance(dt, (T.IntegerType, T.ShortType, T.ByteType)):
        return T.LongType()
    if isinstance(dt, T.ArrayType):
        inner = _canonical(dt.elementType)
        return None if inner is None else T.ArrayType(inner, True)
    if isinstance(dt, T.StructType):
        fields = []
        for f in sorted(dt.fields, key=lambda f: _utf16_key(f.name)):
            if f.name == "":
                continue
            t = _canonical(f.dataType)
            if t is not None:
                fields.append(T.StructField(f.name, t, True))
        return T.StructType(fields) if fields else None
    return dt


def reader_schema(variant_schema: T.DataType | None, has_corrupt: bool) -> T.StructType:
    """The schema Spark's JSON reader infers for records of this merged variant schema."""
    root = _canonical(variant_schema) if variant_schema is not None else None
    fields = list(root.fields) if isinstance(root, T.StructType) else []
    if has_corrupt and all(f.name != CORRUPT for f in fields):
        fields.append(T.StructField(CORRUPT, T.StringType(), True))
        fields.sort(key=lambda f: _utf16_key(f.name))
    return T.StructType(fields)


def case_conflicts(dt: T.DataType, path: str = "") -> list[str]:
    """Key paths where two names at one level differ only in case."""
    found = []
    if isinstance(dt, T.ArrayType):
        return case_conflicts(dt.elementType, path)
    if isinstance(dt, T.StructType):
        seen: dict[str, str] = {}
        for f in dt.fields:
            low = f.name.lower()
            if low in seen and seen[low] != f.name:
                found.append(f"{path}{seen[low]} / {path}{f.name}")
            seen.setdefault(low, f.name)
            found.extend(case_conflicts(f.dataType, f"{path}{f.name}."))
    return found


def merge_variant_types(a: T.DataType | None, b: T.DataType | None) -> T.DataType | None:
    """Merge two raw variant schemas the way the schema aggregate does."""
    if a is None:
        return b
    if b is None:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if a == b:
        return a
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        names = {f.name: f.dataType for f in a.fields}
        for f in b.fields:
            names[f.name] = merge_variant_types(names.get(f.name), f.dataType)
        return T.StructType([T.StructField(k, v, True) for k, v in sorted(names.items(), key=lambda kv: _utf16_key(kv[0]))])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(merge_variant_types(a.elementType, b.elementType), True)
    numeric = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DecimalType, T.DoubleType, T.FloatType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        if isinstance(a, (T.DoubleType, T.FloatType)) or isinstance(b, (T.DoubleType, T.FloatType)):
            return T.DoubleType()
        da = a if isinstance(a, T.DecimalType) else T.DecimalType(20, 0)
        db = b if isinstance(b, T.DecimalType) else T.DecimalType(20, 0)
        if not isinstance(a, T.DecimalType) and not isinstance(b, T.DecimalType):
            return T.LongType()
        scale = max(da.scale, db.scale)
        whole = max(da.precision - da.scale, db.precision - db.scale)
        if whole + scale > 38:
            return T.DoubleType()
        return T.DecimalType(whole + scale, scale)
    return T.VariantType()


# -- parsing records against a schema -------------------------------------------


def parse_records(lines: DataFrame, schema: T.StructType, keys: list[str], body: str = "body") -> DataFrame:
    """Records of JSON lines as typed columns: keys, ``pos``, ``_corrupt``, then the schema's fields.

    Parsing uses ``from_json`` (the JSON reader's own parser) with an array
    schema, so object lines give one record and array lines one per element.
    A line that does not parse gives one record whose ``_corrupt_record``
    (present when the schema has it) is the line; blank lines and empty
    arrays give none.
    """
    data_fields = [f for f in schema.fields if f.name != CORRUPT]
    parse_fields = data_fields or [T.StructField("_none", T.StringType(), True)]
    b = F.col(body)
    parsed = lines.where(_first_char(b) != "").select(
        *keys, b.alias("_body"), F.from_json(b, T.ArrayType(T.StructType(parse_fields), True)).alias("_arr")
    ).where(F.col("_arr").isNull() | (F.size("_arr") > 0))
    rows = parsed.select(
        *keys, "_body", F.col("_arr").isNull().alias("_corrupt"), F.posexplode_outer("_arr").alias("pos", "_r")
    )
    out = [
        F.when(F.col("_corrupt"), F.col("_body")).alias(CORRUPT)
        if f.name == CORRUPT
        else F.col("_r").getField(f.name).alias(f.name)
        for f in schema.fields
    ]
    return rows.select(*keys, F.coalesce("pos", F.lit(0)).alias("pos"), "_corrupt", *out)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def parse_with_declared_schema(lines: DataFrame, schema: T.StructType, keys: list[str], body: str = "body") -> DataFrame:
    """Records against a declared schema, marking records whose values do not fit.

    Fields that fit keep their values; a field that does not fit is null and
    the record is corrupt with ``corrupt_record`` the whole line. Keys match
    exactly, case included; undeclared keys are ignored, missing ones null.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    c = classify_lines(lines.select(*keys, body), body, for_types=False)
    elems = (
        F.when(F.col("_shape") == _SHAPE_OBJECT, F.array(F.col(body)))
        .when(F.col("_shape") == _SHAPE_ARRAY, _elements(F.col(body)))
        .when(F.col("_shape") == _SHAPE_CORRUPT, F.array(F.lit(None).cast("string")))
    )
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    rows = c.select(*keys, F.col(body).alias("_body"), "_shape", F.posexplode(elems).alias("pos", "_text"))
    parsed = rows.withColumn("_p", F.from_json(F.col("_text"), with_corrupt, opts))
    bad = (F.col("_shape") == _SHAPE_CORRUPT) | F.col("_p").getField(CORRUPT).isNotNull()
    fields = [
        F.when(F.col("_shape") != _SHAPE_CORRUPT, F.col("_p").getField(f.name)).alias(f.name) for f in schema.fields
    ]
    return parsed.select(
        *keys, "pos", *fields, bad.alias("corrupt"), F.when(bad, F.col("_body")).alias("corrupt_record")
    )


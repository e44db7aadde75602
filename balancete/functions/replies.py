"""Parse JSON responses from LLM services."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    md5,
    regexp_replace,
    replace,
    schema_of_variant,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from balancete.functions.columns import ColumnOrName, as_column, built_once, let
from balancete.functions.numbers import dot_decimal
from balancete.functions.text import empty_to_null

JSON_FENCE = "```json"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)({_NUMBER})(?!\s*:)'

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse text using `schema`, returning null unless it is exactly one strict JSON object.

    Spark's parser stops after the first value, so the text is wrapped in an array whose second
    element must be a sentinel. The sentinel is the text's own digest, which the text cannot
    contain, so the input can neither close the array early nor forge the sentinel.
    """

    def parse(content: Column) -> Column:
        sentinel = concat(lit(',{"seal":"'), md5(content), lit('"}]}'))
        envelope = from_json(
            concat(lit('{"objects":['), content, sentinel),
            f"objects array<struct<{schema}, seal string>>, corrupt string",
            _STRICT_JSON,
        )

        def unwrap_object(parsed: Column) -> Column:
            has_sentinel = get(parsed.objects, 1).seal == md5(content)
            return when(has_sentinel & parsed.corrupt.isNull(), parsed.objects[0])

        return let(envelope, unwrap_object)

    return let(as_column(text), parse)


def _parse_tagged_list(body: ColumnOrName, field_name: str) -> Column:
    """Return the elements of array `field_name` as JSON text, prefixing every string with '_'.

    Spark coerces any JSON value to a string, so the prefix identifies the actual strings.
    """
    tagged = regexp_replace(body, f'"({_STRING_BODY})"', '"_$1"')
    return parse_json_object(tagged, f"_{field_name} array<string>")[f"_{field_name}"]


def _untag_string(value: Column) -> Column:
    return let(value, lambda text: when(text.startswith("_"), substr(text, lit(2))))


def _trim_to_null(text: Column) -> Column:
    return let(btrim(text, lit(" \t\r\n")), empty_to_null)


@built_once
def blocks_text(body: ColumnOrName) -> Column:
    """Concatenate the text of a response's blocks, returning null if there is none."""
    block_texts = transform(
        _parse_tagged_list(body, "blocks"),
        lambda block: _untag_string(from_json(block, "_text string")["_text"]),
    )
    return _trim_to_null(array_join(block_texts, ""))


@built_once
def first_choice_text(body: ColumnOrName) -> Column:
    """Extract the message text of a response's first choice, returning null if there is none."""
    choice_json = get(_parse_tagged_list(body, "choices"), 0)
    choice = from_json(choice_json, "_message struct<_content: string>")
    return _trim_to_null(_untag_string(choice["_message"]["_content"]))


def total_tokens(body: ColumnOrName) -> Column:
    """Return the total token usage reported by a complete response, or null if unavailable."""
    usage = parse_json_object(body, "usage struct<total_tokens: variant>").usage
    return let(
        usage.total_tokens,
        lambda count: when(
            schema_of_variant(count) == "BIGINT", count.try_cast("bigint")
        ),
    )


def unfence_json(reply: ColumnOrName) -> Column:
    """Return the content of the first Markdown JSON fence, even if unclosed, or the whole reply."""
    reply = as_column(reply)
    after_fence = get(split(reply, JSON_FENCE, 2), 1)
    return coalesce(substring_index(after_fence, "```", 1), reply)


@built_once
def expense_record(reply: ColumnOrName) -> Column:
    """Parse a model reply into a struct of register fields, or null unless it is one JSON object.

    A missing category defaults to an empty string; an explicit null is preserved.
    """

    def parse_record(json_text: Column, marker: Column) -> Column:
        # Spark would convert numbers via double, so parse them as marker-delimited strings.
        replacement = concat(lit('$1"'), marker, lit("$2"), marker, lit('"'))
        quoted = regexp_replace(json_text, lit(_NEXT_NUMBER), replacement)

        def strip_markers(value: Column) -> Column:
            for delimiter in (
                concat(lit('"'), marker),
                concat(marker, lit('"')),
                marker,
            ):
                value = replace(value, delimiter)
            return value

        def build_record(fields: Column) -> Column:
            category_absent = ~array_contains(
                json_object_keys(json_text), "tipo_despesa"
            )
            category = coalesce(
                strip_markers(fields.tipo_despesa), when(category_absent, "")
            )
            record = struct(
                category.alias("tipo_despesa"),
                strip_markers(fields.cnpj).alias("cnpj"),
                strip_markers(fields.data).alias("data_emissao"),
                let(strip_markers(fields.valor), dot_decimal).alias("valor_total"),
            )
            return when(fields.isNotNull(), record)

        schema = "tipo_despesa string, cnpj string, data string, valor string"
        return let(parse_json_object(quoted, schema), build_record)

    def parse_with_marker(text: Column) -> Column:
        return let(
            concat(lit("#"), md5(text)), lambda marker: parse_record(text, marker)
        )

    return let(unfence_json(reply), parse_with_marker)

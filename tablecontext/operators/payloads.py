"""Build JSON ingest payloads for context store documents and memories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.functions.json_text import lower_escapes, to_json
from tablecontext.functions.sql import literal
from tablecontext.operators.corpus import DEFINITION_LAYER, MATCH_FIELDS
from tablecontext.operators.frames import repartition_by_key
from tablecontext.options import DEFAULT_OPTIONS, Options

_RECORD_FIELDS = (
    "source_layer, doc_index AS batch_index, row_from, row_to, row_count, related_tables, "
    "event_start, event_end"
)
_DEFINITION_FIELDS = (
    "source_layer, definition.primary_key, definition.composite_key, definition.unique_keys, "
    "definition.column_names, related_tables, definition.junction, definition.self_referencing, "
    "definition.row_count, definition.rows_stored_as"
)
_MEMORY_FIELDS = "source_layer, entity, related_tables"


def document_envelope(declared: bool, *content_fields: str) -> str:
    """Return SQL that serializes a document's id, `content_fields`, metadata and relations to JSON.

    If the store has a `declared` metadata schema, the match fields go in `metadata` and the rest
    in `additional_metadata`. Otherwise, all metadata fields go in `additional_metadata`.
    """

    def build_envelope_sql(additional_fields: str, keep_nulls: bool) -> str:
        metadata = [
            f"{expr} AS {name}"
            for name, expr in _metadata_fields(additional_fields, declared).items()
        ]
        fields_sql = ", ".join(
            ["id", *content_fields, *metadata, "struct(relations AS ids) AS relations"]
        )
        return to_json(f"struct({fields_sql})", keep_nulls)

    return f"""IF(source_layer = '{DEFINITION_LAYER}',
                  {build_envelope_sql(_DEFINITION_FIELDS, keep_nulls=True)},
                  {build_envelope_sql(_RECORD_FIELDS, keep_nulls=False)})"""


def document_requests(
    documents_df: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Group each batch's consecutive documents into ingest requests of at most `request_size`.

    Returns one row per request with `source_name`, `pg_schema`, `first_index`, the ordered `ids`,
    `text_bytes` and the JSON `payload`. The definitions of a schema count as one batch. Stable
    documents have no batch position, so each gets its own request.
    """
    keyed_df = documents_df.selectExpr(
        "*",
        f"doc_index - place_in_batch % {options.request_size} AS first_index",
        "IF(doc_index IS NULL, id, NULL) AS alone",
        "struct(id, filename, text) AS file",
        f"{document_envelope(options.declare_metadata)} AS envelope",
    )
    # Repartition first: partial aggregation would add a sort without reducing the shuffle size.
    request_key = ["source_name", "pg_schema", "first_index", "alone"]
    grouped = repartition_by_key(keyed_df, *request_key).groupBy(*request_key)
    requests_df = grouped.agg(
        F.expr("sort_array(collect_list(struct(doc_index, id))).id AS ids"),
        F.expr("sum(octet_length(text)) AS text_bytes"),
        F.expr(
            "sort_array(collect_list(struct(doc_index, file, envelope))) AS members"
        ),
    )
    fields = [
        *_routing_fields("knowledge", literal(options.collection or None), options),
        "members.file AS documents",
        "concat('[', array_join(members.envelope, ','), ']') AS document_metadata",
    ]
    return requests_df.selectExpr("* EXCEPT (members, alone)", _payload_sql(fields))


def build_memory_requests(
    memories_df: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Build one request per memory, with `source_name`, `ids`, request fields and JSON `payload`.

    Memories cannot be batched: a request targets one collection, and each memory has its own.
    """
    json_fields = {
        **_metadata_fields(_MEMORY_FIELDS, options.declare_metadata),
        "memories": "array(struct(id, text, false AS infer))",
    }
    requests_df = memories_df.selectExpr(
        "source_name",
        "array(id) AS ids",
        *_routing_fields("memory", "collection", options),
        *[
            f"{lower_escapes(to_json(expr))} AS {name}"
            for name, expr in json_fields.items()
        ],
    )
    fields = ["type", "database", "collection", "upsert", *json_fields]
    return requests_df.selectExpr("*", _payload_sql(fields))


def serialize_documents(
    documents_df: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Serialize each document and its request fields to a self-contained JSON `item`."""
    content_fields = [
        *_routing_fields("knowledge", "collection", options),
        "filename",
        "text",
    ]
    return documents_df.selectExpr(
        f"{document_envelope(options.declare_metadata, *content_fields)} AS item"
    )


def serialize_memories(
    memories_df: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Serialize each memory and its request fields to a self-contained JSON `item`."""
    metadata = _metadata_fields(_MEMORY_FIELDS, options.declare_metadata)
    fields = ["id", *_routing_fields("memory", "collection", options), "text"]
    fields += [f"{expr} AS {name}" for name, expr in metadata.items()]
    return memories_df.selectExpr(f"{to_json(f'struct({", ".join(fields)})')} AS item")


def _metadata_fields(additional_fields: str, declared: bool) -> dict[str, str]:
    match_fields = ", ".join(MATCH_FIELDS)
    if declared:
        return {
            "metadata": f"struct({match_fields})",
            "additional_metadata": f"struct({additional_fields})",
        }
    return {"additional_metadata": f"struct({match_fields}, {additional_fields})"}


def _routing_fields(item_type: str, collection_sql: str, options: Options) -> list[str]:
    return [
        f"{literal(item_type)} AS type",
        f"{literal(options.database)} AS database",
        f"{collection_sql} AS collection",
        "true AS upsert",
    ]


def _payload_sql(fields: list[str]) -> str:
    request_sql = f"struct({', '.join(fields)})"
    return f"{to_json(request_sql, keep_nulls=False)} AS payload"

"""Load exported definition files and profile their schema."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from typing import Any, NoReturn

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.documents import (
    DOCUMENT,
    ARRAY_LENGTH,
    parse_error_reason,
    with_parsed_document,
)
from lakeferry.functions.totals import total
from lakeferry.operators.compare import union_all
from lakeferry.operators.lineage import materialize
from lakeferry.run import Run
from lakeferry.session import run_concurrently, pickle_module_by_value
from lakeferry.sources.definitions import SETTINGS, name_or_unknown
from lakeferry.sources.estate import Estate
from lakeferry.sources.folders import (
    INVALID_LAYOUT_ERROR,
    list_files,
    open_folder,
    read_files,
)

pickle_module_by_value(__name__)

# Export folder layout: <workspace id>/job_<percent-encoded job id>.json.
_DEFINITION_PATH = r"\A(-?[0-9]+)/job_([^/]*)\.json\z"

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELD_COUNTS_SCHEMA = """kind string, field_path string, json_type string, occurrences bigint, documents bigint,
    workspace_ids array<bigint>"""


def load_definitions(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Bulk load a folder with one JSON file per job and return each file's status, job name and task count.

    Valid documents are written to the export table `definitions/jobs`. Files that are empty, corrupt, unreadable
    or outside the expected layout are quarantined with a reason. Files are listed and read on the executors because
    Spark's file sources skip empty files and keep the whole listing in one process.
    """
    run, root = run or Run.start(spark), open_folder(spark, input_dir)
    listing = list_files(spark, source=root).withColumn(
        "file_path", F.concat(F.lit(f"{root.uri}/"), "path")
    )
    workspace_id = F.regexp_extract("path", _DEFINITION_PATH, 1).try_cast("bigint")
    encoded_id = F.regexp_extract("path", _DEFINITION_PATH, 2)
    raw_files = read_files(listing.where(workspace_id.isNotNull()), root).select(
        workspace_id.alias("workspace_id"),
        F.coalesce(
            F.try_url_decode(F.replace(encoded_id, F.lit("+"), F.lit("%2B"))),
            encoded_id,
        ).alias("job_id"),
        "file_path",
        "bytes",
        "content",
        "error",
        F.expr("try_validate_utf8(string(content)) AS body"),
    )
    job_name = name_or_unknown(SETTINGS.read("$.name"), DOCUMENT.read("$.name"))
    parsed_files = materialize(
        with_parsed_document(raw_files).select(
            *raw_files.drop("body").columns,
            F.expr(
                "CASE WHEN bytes = 0 THEN 'empty' WHEN readable THEN 'ok' ELSE 'corrupt' END AS status"
            ),
            F.when(F.col("readable"), job_name).alias("job_name"),
            F.when(F.col("readable"), SETTINGS.read("$.tasks", ARRAY_LENGTH)).alias(
                "task_count"
            ),
        )
    )
    valid_documents = parsed_files.where("status = 'ok'").selectExpr(
        "workspace_id", "job_id", "file_path", "string(content) AS body"
    )
    reason = F.coalesce(
        "error", parse_error_reason(F.expr("try_validate_utf8(string(content))"))
    )
    invalid_dfs = [
        parsed_files.where("status != 'ok'")
        .withColumn("reason", reason)
        .drop("job_name", "task_count", "error"),
        listing.where(workspace_id.isNull()).select(
            "file_path", "bytes", F.lit(INVALID_LAYOUT_ERROR).alias("reason")
        ),
    ]
    run_concurrently(
        spark,
        lambda: run.export("definitions/jobs").replace(valid_documents),
        lambda: run.quarantine("definition_files").replace(union_all(invalid_dfs)),
    )
    return parsed_files.drop("file_path", "content", "error")


def profile_definition_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every field path and JSON type in the source definitions to help review the cleaning rules.

    Column expressions cannot traverse arbitrary nesting, so each batch of documents is parsed and traversed in
    Python, with no depth or size limit, and the counts are pre-aggregated before the shuffle.
    """
    documents = (
        Estate(spark, input_dir).source("asset_definitions").where("body IS NOT NULL")
    )
    field_counts = documents.select("workspace_id", "kind", "body").mapInPandas(
        _count_fields, _FIELD_COUNTS_SCHEMA
    )
    return (
        field_counts.select(
            "*", F.posexplode("workspace_ids").alias("position", "workspace_id")
        )
        .groupBy("kind", "field_path", "json_type")
        .agg(
            total("occurrences", where="position = 0").alias("occurrences"),
            total("documents", where="position = 0").alias("documents"),
            F.count_distinct("workspace_id").alias("workspaces"),
        )
    )


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Aggregate each batch into one `_FIELD_COUNTS_SCHEMA` row per kind, field path and JSON type."""
    for batch in batches:
        for kind, group in batch.groupby("kind"):
            occurrences, workspace_ids_by_field = Counter(), defaultdict(list)
            for workspace_id, body in zip(group["workspace_id"], group["body"]):
                fields = _list_field_types(_parse_object_or_empty(body))
                occurrences.update(fields)
                for field in set(fields):
                    workspace_ids_by_field[field].append(workspace_id)
            yield pd.DataFrame(
                (
                    kind,
                    _sanitize_surrogates(path),
                    json_type,
                    occurrences[path, json_type],
                    len(ids),
                    list(set(ids)),
                )
                for (path, json_type), ids in workspace_ids_by_field.items()
            )


def _parse_object_or_empty(text: str) -> dict:
    """Parse a JSON object, returning an empty dict for invalid JSON or any other JSON type."""
    try:
        try:
            value = _loads(text)
        except RecursionError:
            value = _loads_iteratively(text)
    except ValueError:
        return {}
    return value if type(value) is dict else {}


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


_loads = partial(json.loads, parse_int=float, parse_constant=_reject_json_constant)


def _loads_iteratively(text: str) -> Any:
    """Parse JSON whose nesting exceeds the recursion limit.

    Each object or array is parsed at its closing bracket and replaced in its parent by the placeholder `[n]`.
    """
    containers, stack = [], [[]]

    def resolve_placeholder(value: Any) -> Any:
        return containers[int(value[0])] if type(value) is list else value

    for token in re.findall(r'(?s)"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++|.', text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            flat = _loads("".join(stack.pop()))
            containers.append(
                dict(zip(flat, map(resolve_placeholder, flat.values())))
                if token == "}"
                else [*map(resolve_placeholder, flat)]
            )
            stack[-1].append(f"[{len(containers) - 1}]")
    return resolve_placeholder(_loads("".join(stack[-1])))


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which can appear in JSON keys but cannot be encoded as UTF-8."""
    return text.encode(errors="replace").decode()


def _list_field_types(document: dict) -> list[tuple[str, str]]:
    """Return the path and JSON type of every value, traversing breadth-first to avoid the recursion limit."""
    nodes = [("$", document)]
    for path, value in nodes:
        if type(value) is dict:
            nodes += [(f"{path}.{key}", member) for key, member in value.items()]
        elif type(value) is list:
            nodes += [(f"{path}[]", element) for element in value]
    return [(path, _JSON_TYPES[type(value)]) for path, value in nodes[1:]]

"""User-defined models, each written as a Spark SQL query with declarative tests."""

import re
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from tarnworks.plans.models import BuildReport, Docs, Model, ModelSchema, build_models
from tarnworks.sources.external import create_file_view

INCREMENTAL_MATERIALIZATIONS = ("append", "merge")
MATERIALIZATIONS = ("table", "view", *INCREMENTAL_MATERIALIZATIONS)


@dataclass(frozen=True)
class SqlModel:
    """A named SQL query. In ``sql`` and ``sql_tests``, a ``{name}`` placeholder references the model of that name.

    ``stored_as`` sets the materialization: ``table`` (full refresh), ``view``, ``append`` (insert only rows with
    a new ``key``) or ``merge`` (upsert by ``key``). ``references`` maps a foreign key column to its parent
    ``model.column``. Each row returned by a query in ``sql_tests`` counts as a failure.
    The model ``description`` and the column descriptions in ``columns`` are published to the catalog.
    """

    name: str
    sql: str
    stored_as: str = "table"
    key: str | None = None
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    references: Mapping[str, str] = field(default_factory=dict)
    sql_tests: Mapping[str, str] = field(default_factory=dict)
    description: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.stored_as not in MATERIALIZATIONS:
            raise ValueError(
                f"{self.name} cannot be stored as {self.stored_as!r}; choose from {', '.join(MATERIALIZATIONS)}"
            )
        if self.stored_as in INCREMENTAL_MATERIALIZATIONS and not self.key:
            raise ValueError(f"{self.name} needs a key to {self.stored_as} by")


def _find_model_refs(sql: str, names: Sequence[str]) -> list[str]:
    return [name for name in names if f"{{{name}}}" in sql]


def _resolve_model_refs(schema: ModelSchema, sql: str, names: Sequence[str]) -> str:
    return re.sub(
        r"\{(\w+)\}",
        lambda match: schema.sql_name(match[1]) if match[1] in names else match[0],
        sql,
    )


def _materialize_model(
    schema: ModelSchema, model: SqlModel, names: Sequence[str]
) -> None:
    query = _resolve_model_refs(schema, model.sql, names)
    sources = _find_model_refs(model.sql, names)
    docs = Docs(model.description, model.columns)
    match model.stored_as:
        case "table":
            schema.rebuild(model.name, schema.spark.sql(query), sources)
        case "view":
            schema.define_view(model.name, query, docs)
        case "append":
            schema.extend(
                model.name,
                schema.spark.sql(query),
                model.key,
                inputs=schema.positions(sources),
            )
        case "merge":
            schema.merge(model.name, schema.spark.sql(query), model.key, sources)
    if model.stored_as != "view":
        schema.describe(model.name, docs)


def _build_model_tests(
    schema: ModelSchema, model: SqlModel, names: Sequence[str]
) -> dict[str, Callable[[], int]]:
    def count_rows(sql: str) -> int:
        return schema.spark.sql(_resolve_model_refs(schema, sql, names)).count()

    tests = {
        f"not_null({col})": partial(schema.count_nulls, model.name, col)
        for col in model.not_null
    }
    tests |= {
        f"unique({col})": partial(schema.count_repeats, model.name, col)
        for col in model.unique
    }
    for col, parent in model.references.items():
        tests[f"references({col})"] = partial(
            schema.count_orphans, model.name, col, *parent.split(".", 1)
        )
    tests |= {
        test_name: partial(count_rows, sql)
        for test_name, sql in model.sql_tests.items()
    }
    return {f"{model.name}.{test_name}": test for test_name, test in tests.items()}


def build_sql_models(schema: ModelSchema, models: Sequence[SqlModel]) -> BuildReport:
    """Materialize and test models in the given order. Each must follow the models that it or its tests depend on."""
    names = [model.name for model in models]
    steps = []
    for index, model in enumerate(models):
        dependencies = {parent.split(".")[0] for parent in model.references.values()}
        dependencies.update(
            *(
                _find_model_refs(sql, names)
                for sql in (model.sql, *model.sql_tests.values())
            )
        )
        if forward_refs := dependencies.intersection(names[index + 1 :]):
            raise ValueError(
                f"{model.name} must be listed after {', '.join(sorted(forward_refs))}"
            )
        materialize = partial(_materialize_model, schema, model, names)
        steps.append(
            Model(
                model.name,
                materialize,
                sorted(dependencies),
                _build_model_tests(schema, model, names),
            )
        )
    return build_models(schema, steps)


def build_project(schema: ModelSchema, project_toml: str) -> BuildReport:
    """Build the models defined in a TOML string.

    Each ``[files.<name>]`` table holds arguments for ``create_file_view``, and each ``[models.<name>]`` table
    holds arguments for ``SqlModel``.
    """
    config = tomllib.loads(project_toml)
    models = [SqlModel(name, **options) for name, options in config["models"].items()]
    for name, options in config.get("files", {}).items():
        create_file_view(schema.spark, name, **options)
    return build_sql_models(schema, models)

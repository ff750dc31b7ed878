"""Best-effort, regex-based extraction of table references from SQL queries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_IDENTIFIER = r"`(?:[^`]++|``)*+`"
_IDENTIFIER = rf"(?:{_QUOTED_IDENTIFIER}|\w++)"
_FULL_NAME = rf"{_IDENTIFIER}\s*+\.\s*+{_IDENTIFIER}\s*+\.\s*+{_IDENTIFIER}"
_COMMENT_OR_LITERAL = (
    r"""--[^\n]*+|/\*.*?\*/|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
)
# Keywords that end a FROM clause.
_FROM_CLAUSE_TERMINATORS = "SELECT|WHERE|GROUP|HAVING|WINDOW|QUALIFY|ORDER|SORT|CLUSTER|DISTRIBUTE|LIMIT|UNION|INTERSECT|EXCEPT"
_INNERMOST_PARENS = rf"\(((?:{_QUOTED_IDENTIFIER}|[^()`]++)*+)\)"


def extract_table_names(query: Column) -> Column:
    """Extract fully qualified table names (`catalog.schema.name`) from FROM clauses, lowercased and unquoted."""
    stripped_query = F.regexp_replace(
        query, rf"(?s)({_QUOTED_IDENTIFIER})|{_COMMENT_OR_LITERAL}", "$1 "
    )
    from_pattern = rf"(?iU)\bFROM\b((?:{_QUOTED_IDENTIFIER}|\.\w++|(?!(?:{_FROM_CLAUSE_TERMINATORS})\b)\w++|[^\w`;])*+)"
    from_clauses = F.concat_ws(
        ",",
        F.regexp_extract_all(_flatten_parentheses(stripped_query), F.lit(from_pattern)),
    )
    table_names = F.regexp_extract_all(
        from_clauses, F.lit(rf"(?iU)(?:\A|,|\bJOIN\b)\s*+({_FULL_NAME})")
    )
    return F.transform(
        table_names,
        lambda name: F.lower(F.regexp_replace(name, r"`(`)|`|\s*+(\.)\s*+", "$1$2")),
    )


def _flatten_parentheses(query: Column) -> Column:
    """Move each parenthesized expression to the end of the query as a separate statement."""

    def flatten_innermost(text: Column, _: Column) -> Column:
        inner_exprs = F.regexp_extract_all(
            text, F.lit(rf"{_QUOTED_IDENTIFIER}|{_INNERMOST_PARENS}")
        )
        outer_query = F.regexp_replace(
            text, rf"({_QUOTED_IDENTIFIER})|{_INNERMOST_PARENS}", "$1 "
        )
        return F.when(
            text.contains("("), F.concat_ws(";", outer_query, inner_exprs)
        ).otherwise(text)

    return F.aggregate(
        F.array_repeat(F.lit(0), F.regexp_count(query, F.lit(r"\("))),
        query,
        flatten_innermost,
    )

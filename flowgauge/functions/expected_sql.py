"""Typed JSON accessors in DuckDB SQL, shared by the reference queries used in tests."""


def json_object(text: str) -> str:
    """Return SQL that parses ``text`` as JSON, yielding null unless it is a valid object."""
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN TRY_CAST({text} AS JSON) END"


def text_at(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '$.{path}') = 'VARCHAR' THEN {document} ->> '$.{path}' END"


def flag_at(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '$.{path}') = 'BOOLEAN' THEN ({document} ->> '$.{path}') = 'true' END"


def number_at(document: str, path: str) -> str:
    is_number = f"json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return (
        f"CASE WHEN {is_number} THEN TRY_CAST({document} ->> '$.{path}' AS DOUBLE) END"
    )


def integer_at(document: str, path: str, sql_type: str) -> str:
    number = number_at(document, path)
    return f"CASE WHEN {number} % 1 = 0 THEN TRY_CAST({number} AS {sql_type}) END"

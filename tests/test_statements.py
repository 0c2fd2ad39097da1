"""Check consistency between the SQL statements and the registered queries."""

from __future__ import annotations

import pytest

from millrace.queries import sql
from millrace.queries.catalog import named_queries


def test_every_sql_statement_has_a_registered_query():
    assert set(sql.names()) <= set(named_queries())

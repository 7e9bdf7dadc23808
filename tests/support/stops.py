"""Fault injection for simulating job failures."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tillhouse import StoredTable


@contextmanager
def stopped_before_commit(table_name: str):
    """Inject a failure between a table's write and its commit, and assert that the enclosed job raises it."""
    original_commit = StoredTable._commit

    def failing_commit(table, version):
        if table.path.endswith(f"/{table_name}") and version.folders:
            raise RuntimeError("stopped for the test")
        return original_commit(table, version)

    with patch.object(StoredTable, "_commit", failing_commit), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield

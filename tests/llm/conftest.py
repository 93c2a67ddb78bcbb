import pytest
from pyspark.sql.udf import UserDefinedFunction


@pytest.fixture
def without_python(monkeypatch):
    """Fail the test if a Python UDF is added to any query plan."""

    def fail_on_udf_call(*_args, **_kwargs):
        pytest.fail("a Python function was put into a plan")

    monkeypatch.setattr(UserDefinedFunction, "__call__", fail_on_udf_call)

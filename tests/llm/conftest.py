from tests.conftest import scratch, spark  # the session that all tests share

__all__ = ["scratch", "spark"]

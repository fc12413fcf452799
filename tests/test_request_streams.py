from tallyfold.session import short_methods

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_explicit_huge_method_limit_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(HUGE_METHOD_LIMIT_KEY, "20000")
    with short_methods(session):
        assert session.conf.get(HUGE_METHOD_LIMIT_KEY) == "20000"
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY) == "20000"

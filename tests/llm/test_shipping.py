from tests.shipping import assert_pickled_by_value


def test_operators_are_pickled_by_value():
    assert_pickled_by_value("llm")

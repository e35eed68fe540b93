from tests.shipping import assert_pickled_by_value


def test_executor_code_is_pickled_by_value():
    assert_pickled_by_value(
        "runtime",
        "functions",
        "operators",
        "sources",
        "recognizer",
        "plans",
        "streaming",
    )

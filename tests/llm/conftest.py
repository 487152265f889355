import pytest

#: Texts made up for these tests: nulls, white space, repeats, mixed scripts and very long words.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "One  two\t\tthree \n four", "it's we'll I'd", "naïve Σίσυφος ÉCOLE", "日本語 の 文 😀😀",
    "<|endoftext|> in <|endoftext|><|startoftext|>text", "a" * 5000, "x y " * 2000, "tab\tand\x0bothers\x1c\x85\xa0end",
    "e\u0301 combining \u0558 new", "Same line here, long enough\nsame LINE here, long enough\nother", "\x00nul\x00", "ab" * 3, "12345 6.7",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, text, "en" if i % 3 else None, "web", 0, 1) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[5], rows[5], (None, "no id", None, None, None, 2), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_words int")

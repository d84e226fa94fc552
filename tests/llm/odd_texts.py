"""Texts made up for the tests: odd white space, marks, casing, scripts and lengths."""

ODD_TEXTS = ["", " ", "a  b\n c", "Tab\there \x1c!\x1c x", "no\xa0break   em ", "x" * 30_000, "<|endoftext|> y",
             "ÉCOLE ÎLE İstanbul ΣΑΣ", "don't  we'LL\r\n\r\nok", " lead", "trail ", "é ́x", "日本語 テキスト",
             "ab" * 3_000, "\x00 nul", "a　 b", "12345 67,8.9", "=" * 250, "qzxj" * 70]

"""Jobs that turn a text corpus into training data: language, toxicity,
personal data, secrets, benchmark overlap, near copies, main text of web pages
and token files."""

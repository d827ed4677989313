"""Text, web-page and vector operators for preparing language-model training data."""

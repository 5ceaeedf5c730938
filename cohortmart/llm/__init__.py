"""Operators that turn raw text tables into language-model training data, and the jobs that apply them."""

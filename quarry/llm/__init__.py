"""Operators that prepare text for language-model training: cleaning, de-duplication,
language and quality decisions, decontamination, personal data, archives, mixing and scoring."""

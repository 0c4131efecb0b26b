"""Data quality audits that check stored tables against rules that are not enforced after a row is written."""

"""Incremental jobs that apply daily change deliveries to stored tables, with the same result as a full rebuild.

Each change is a complete new version of a record. The highest `change_no` takes precedence regardless of arrival
order, and any change supersedes the full export, whose rows have a null `change_no`.
"""

"""Backfills, gap checks and restatements for the vendor's full exports of TV airings and actions."""

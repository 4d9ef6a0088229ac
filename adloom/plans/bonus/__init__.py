"""Affiliate bonus jobs: exports to the affiliate network and the ledger of sent bonuses."""

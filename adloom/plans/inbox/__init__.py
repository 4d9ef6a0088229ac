"""Ingest the TV attribution vendor's zipped action files from the inbox into the lake and archive them."""

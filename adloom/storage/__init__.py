"""File system and object store access, and the shared workspace directory for jobs."""

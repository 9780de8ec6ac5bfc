"""Generic DataFrame operators, independent of the credit data's tables and schemas."""

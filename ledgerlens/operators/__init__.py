"""Generic DataFrame operators. They take column names as parameters and do not depend on any specific schema."""

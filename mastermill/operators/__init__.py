"""Generic DataFrame operators, independent of the material data model."""

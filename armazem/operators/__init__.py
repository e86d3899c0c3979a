"""Generic DataFrame -> DataFrame operators the warehouse jobs are composed of."""

"""Column expressions shared by the operators. None of them is a UDF,
except ``json_kind``, the strict JSON check."""

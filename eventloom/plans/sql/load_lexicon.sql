SELECT DISTINCT list_name, word FROM lexicons

SELECT amfi_code, date, nav FROM filled_nav WHERE delivery = 1 AND nav > 0

SELECT department FROM staff

SELECT seq, id FROM readings

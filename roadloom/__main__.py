import sys

from roadloom.cli import main

sys.exit(main())

from ratingloom.cli import main

raise SystemExit(main())
